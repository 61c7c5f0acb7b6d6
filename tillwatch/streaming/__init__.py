"""Structured Streaming jobs. Each uses a checkpoint and atomic batch writes, so it can be restarted safely."""
