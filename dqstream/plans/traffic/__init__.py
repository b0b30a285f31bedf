"""Queries that generate messages from stored transactions."""
