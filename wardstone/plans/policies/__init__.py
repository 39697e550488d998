"""Parsing and flattening of policy documents."""
