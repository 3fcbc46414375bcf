"""Queries on delivered files, their loads and the job log."""
