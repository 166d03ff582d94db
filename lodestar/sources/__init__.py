"""Readers and writers: typed tables, message streams, files, JDBC pages and versioned snapshots."""
