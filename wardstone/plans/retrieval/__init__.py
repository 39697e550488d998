"""Policy checks and search for document retrieval."""
