"""Rule enforcement on governed data."""
