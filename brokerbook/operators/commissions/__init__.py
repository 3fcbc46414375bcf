"""Calculated commissions: the monthly return, ledger postings, audits and statements."""
