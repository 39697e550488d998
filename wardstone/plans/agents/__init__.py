"""Guardrails for agents that generate SQL and call tools."""
