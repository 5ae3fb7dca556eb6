"""Readers and writers: raw feeds, CSV exports and the snapshot store."""
