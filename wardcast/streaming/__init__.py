"""Structured Streaming queries that keep tables current as messages and scores arrive."""
