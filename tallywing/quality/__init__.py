"""Data quality checks that detect source data issues and measure their impact on the models."""
