"""Individual data quality checks and end-to-end validation of the stored feed."""
