"""Release gate checks for proposed changes."""
