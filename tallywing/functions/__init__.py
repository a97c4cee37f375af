"""Column expressions for lenient casts, dates, text, CSV parsing, geometry and sort keys."""
