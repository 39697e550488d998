"""The lineage graph of the catalogue."""
