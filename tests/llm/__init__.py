"""Tests for the corpus operators. All texts, pages and toxic language samples are synthetic."""
