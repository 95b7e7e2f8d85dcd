"""Readers for exports and lookups, and table storage."""
