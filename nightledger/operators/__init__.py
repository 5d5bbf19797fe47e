"""Reusable DataFrame transformations that stay exact under heavy key skew."""
