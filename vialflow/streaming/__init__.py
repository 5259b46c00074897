"""Structured Streaming jobs that update tables incrementally as order files arrive."""
