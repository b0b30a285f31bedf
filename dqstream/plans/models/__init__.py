"""Isolation Forest training, scoring and analysis."""
