"""Structured Streaming loads of contact messages and staging files."""
