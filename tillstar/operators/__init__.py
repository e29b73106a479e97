"""Shared DataFrame operators that tolerate heavily skewed keys."""
