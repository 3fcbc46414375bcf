"""Queries on calculated commissions and the month-end outputs."""
