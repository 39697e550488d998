"""Readers and writers: input tables, document formats and the output store."""
