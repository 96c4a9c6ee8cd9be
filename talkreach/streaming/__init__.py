"""Structured Streaming jobs and the incremental state they maintain."""
