"""Structured Streaming jobs for continuous scoring and monitoring."""
