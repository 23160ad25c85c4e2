"""Reusable table operators: exact and approximate buckets, newest row per key, data checks."""
