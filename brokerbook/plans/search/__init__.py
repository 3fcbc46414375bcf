"""Saved searches over the portfolio, commission plans and broker directory."""
