"""Structured Streaming versions of the harvest and feed jobs."""
