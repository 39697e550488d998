"""Request evaluation using rules, offline mode or an external service."""
