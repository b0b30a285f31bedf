"""Batch jobs that read tables and write their results."""
