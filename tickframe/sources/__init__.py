"""Typed readers and writers: stored tables, vendor files, message streams and sinks."""
