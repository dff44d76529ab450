"""Structured Streaming sources, and sinks that incrementally update stored tables."""
