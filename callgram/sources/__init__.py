"""Readers and writers for input tables, job outputs, logs and result stores."""
