"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators read only the columns they specify, so other columns may have any name. Multi-pass operators require a
deterministic input that returns the same rows on every read. Nothing else in keyfold depends on this package.
"""
