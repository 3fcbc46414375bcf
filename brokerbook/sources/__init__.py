"""Data sources and sinks: input tables, scratch storage and the warehouse."""
