"""Structured Streaming jobs that keep the lake layers current as files arrive."""
