"""Audits of submitted SQL queries."""
