"""Queries on service commissions and their settlements."""
