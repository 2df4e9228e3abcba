"""Structured Streaming stages over delivered CSV records."""
