"""Structured Streaming jobs: change feed application, redelivery removal, windowed counts and file landing."""
