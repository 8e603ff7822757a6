"""Structured Streaming sources, topics and restartable loads."""
