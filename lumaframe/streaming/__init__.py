"""Structured Streaming queries over incoming images, checkpoints and metrics."""
