"""Queries on premium receipt movements."""
