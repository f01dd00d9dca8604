"""Readers, response adapters and catalog storage."""
