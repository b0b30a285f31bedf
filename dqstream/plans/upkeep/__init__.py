"""Maintenance queries that audit and repair the stored tables."""
