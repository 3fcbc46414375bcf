"""Queries on vendor records for the finance system."""
