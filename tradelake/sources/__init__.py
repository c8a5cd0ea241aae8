"""Readers: declared-schema table scans and file streams."""
