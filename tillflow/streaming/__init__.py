"""Structured Streaming jobs. Each stores its tables and checkpoint in one layer and resumes after a restart."""
