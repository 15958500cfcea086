"""Structured Streaming versions of the capture, link and analysis jobs."""
