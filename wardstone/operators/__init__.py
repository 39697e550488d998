"""DataFrame transformations, independent of storage paths. ``plans`` connects them to tables."""
