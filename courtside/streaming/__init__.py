"""Structured Streaming jobs that keep results up to date as raw files arrive."""
