"""Reusable DataFrame transformations. All of them tolerate heavily skewed keys."""
