"""Test data, brute-force reference queries and result comparison helpers."""
