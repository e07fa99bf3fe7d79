"""Structured Streaming versions of the daily facts, validation and joins."""
