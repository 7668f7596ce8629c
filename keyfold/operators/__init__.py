"""Operators: plain functions from DataFrames to DataFrames.

Operators use multiset semantics, so duplicate rows each count. Keys are compared with exact, null-safe equality.
"""
