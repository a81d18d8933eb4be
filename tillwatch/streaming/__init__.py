"""Structured Streaming jobs. Each checkpoints its progress in the store that it writes to."""
