"""Queries that compute their results with Structured Streaming."""
