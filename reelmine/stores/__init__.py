"""Persisted results that are updated incrementally from batches of new ratings.

Every refresh is atomic and idempotent: an interrupted refresh leaves either the old or the new
state, and reapplying a batch has no effect.
"""
