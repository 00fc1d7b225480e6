"""Structured Streaming jobs for the POS message bus."""
