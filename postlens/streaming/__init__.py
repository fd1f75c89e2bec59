"""Structured Streaming jobs: the collector's progress count, id dedupe, the consumer and the post pipeline."""
