"""Reusable DataFrame transformations designed to scale and to handle data skew."""
