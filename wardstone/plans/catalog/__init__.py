"""Catalog search, inspection and validation."""
