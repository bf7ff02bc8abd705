"""Structured Streaming jobs, keyed sinks and the end-to-end ticket application."""
