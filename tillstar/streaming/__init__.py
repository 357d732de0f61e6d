"""Structured Streaming jobs that incrementally update tables between full loads."""
