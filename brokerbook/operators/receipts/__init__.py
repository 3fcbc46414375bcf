"""Premium receipt movements, from raw lines to commissionable transactions and reports."""
