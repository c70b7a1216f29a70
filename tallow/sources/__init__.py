"""Readers and writers: raw files, JDBC imports, versioned tables and report sinks."""
