"""Structured Streaming jobs: the same operators over file streams, restartable from checkpoints."""
