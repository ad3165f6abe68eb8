"""Readers for raw source files, and readers and writers for persisted tables."""
