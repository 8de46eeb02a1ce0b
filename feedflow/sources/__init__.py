"""Readers and writers: warehouse tables, the feed source, landing and export sinks."""
