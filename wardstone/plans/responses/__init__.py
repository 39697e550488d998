"""Logged responses from an external decision service."""
