"""Tests for the library. All names, tax ids and accounts are synthetic."""
