"""Decision auditing and impact analysis for rule changes."""
