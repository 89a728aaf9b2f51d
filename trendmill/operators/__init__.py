"""Reusable DataFrame transformations that tolerate heavy key skew."""
