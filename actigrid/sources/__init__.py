"""Readers and writers: study tables, device exports and per-session outputs."""
