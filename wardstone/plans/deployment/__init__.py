"""Loading, reloading and removing governed data and serving tables."""
