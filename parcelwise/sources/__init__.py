"""Readers and writers: declared table schemas, the catalog, CSV and table sinks."""
