"""Queries on broker payments, receipts and invoices."""
