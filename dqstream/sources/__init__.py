"""Readers for stored tables, message streams and rule files."""
