"""The exception workflow for human review of conditional requests."""
