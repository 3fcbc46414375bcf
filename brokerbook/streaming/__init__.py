"""Structured Streaming queries that run the file loaders on a folder of incoming deliveries."""
