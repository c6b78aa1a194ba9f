"""Structured Streaming jobs sharing the batch operators."""
