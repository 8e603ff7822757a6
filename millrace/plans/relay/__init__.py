"""Publish JSON Lines files to a topic as messages and load them through subscribers."""
