"""Incremental Structured Streaming jobs, all of which resume after a restart."""
