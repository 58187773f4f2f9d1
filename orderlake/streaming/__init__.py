"""Structured Streaming jobs. They apply the same operators as the batch jobs."""
