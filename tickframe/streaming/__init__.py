"""Structured Streaming jobs: file or topic streams in, checkpointed state, idempotent sinks."""
