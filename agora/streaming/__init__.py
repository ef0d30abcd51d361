"""Structured Streaming jobs: keep raw tables current from change streams, and refresh the
warehouse per micro-batch."""
