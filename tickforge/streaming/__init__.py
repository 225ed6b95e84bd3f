"""Structured Streaming jobs: the trend pipeline and its stateful relatives."""
