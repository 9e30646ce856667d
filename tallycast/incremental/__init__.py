"""Incrementally updated tables, shared by batch and streaming jobs.

The incident log numbers its batches, and each derived table tracks the last batch it has processed.
Merges are idempotent: after a failure at any point, replaying the same input inserts no duplicates,
and the derived tables resume from their last processed batch.
"""
