"""Queries on transaction correction requests."""
