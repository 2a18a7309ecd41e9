"""Generic DataFrame transformations that take column names as arguments and are independent of the clinical schema.

All are designed for skewed data, where a single key, group or duplicate row may account for a large share of the input.
"""
