"""The portfolio of broker assignments to policies and bonds, and the movements that update it."""
