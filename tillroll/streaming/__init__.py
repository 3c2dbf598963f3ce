"""Structured Streaming jobs that keep tables current as lines and feed records arrive."""
