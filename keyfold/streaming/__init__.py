"""Structured Streaming versions of the keyed operators.

Each job stores its result and checkpoint in one directory. Restarting a job on that directory resumes it from the
checkpoint with exactly-once semantics. Late data is never dropped.
"""
