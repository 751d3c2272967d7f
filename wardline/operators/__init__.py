"""Generic DataFrame transformations.

All operators are domain-agnostic and stay parallel when the data is heavily skewed toward a single key.
"""
