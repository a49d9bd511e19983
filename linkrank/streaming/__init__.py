"""Structured Streaming jobs that keep edge tables and counts current."""
