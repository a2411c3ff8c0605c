"""Structured Streaming jobs. Each job stores its tables and checkpoint in one folder."""
