"""Distributed join, window and search algorithms that handle data skew."""
