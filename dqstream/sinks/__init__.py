"""Writers for result tables, outgoing messages and intermediate data."""
