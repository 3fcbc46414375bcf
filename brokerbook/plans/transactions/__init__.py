"""Queries on stored and staged transactions."""
