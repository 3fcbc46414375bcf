"""Jobs that write to the warehouse.

A job takes the warehouse and the input tables. It commits its writes atomically and derives the remaining
work from the stored state, so it is safe to rerun after an interruption.
"""
