"""Data sources and sinks: archives, CSV files, databases and warehouse tables."""
