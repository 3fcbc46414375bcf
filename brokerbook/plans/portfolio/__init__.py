"""Queries on policy movements and the broker portfolio."""
