"""Structured Streaming word counts."""
