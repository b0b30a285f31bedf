"""Queries that run the streaming jobs against a replay of the stored feed."""
