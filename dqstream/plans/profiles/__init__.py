"""Data profiling queries for diagnosing quality issues in the feed."""
