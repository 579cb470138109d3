"""Structured Streaming jobs over folders of arriving table files."""
