"""Execution planning helpers: size estimation, skew handling and staging in shared storage."""
