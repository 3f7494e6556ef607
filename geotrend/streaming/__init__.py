"""Structured Streaming jobs: the same operators over landing folders."""
