"""Structured Streaming jobs. All retain late data and resume from their checkpoints."""
