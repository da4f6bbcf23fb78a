"""Helpers that run Structured Streaming queries and keep their outputs in durable tables."""
