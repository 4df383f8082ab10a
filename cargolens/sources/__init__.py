"""Readers and writers: declared-schema scans, table sinks, CSV export, locations."""
