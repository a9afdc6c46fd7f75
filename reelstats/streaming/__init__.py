"""Structured Streaming jobs over the three topics.

Every job keeps Spark's checkpoint (source offsets, and state for stateful
operators) in a folder that survives restarts, and writes each micro-batch
idempotently: a batch that is replayed after a failure rewrites exactly the
output it wrote before, so results hold each message exactly once.
"""
