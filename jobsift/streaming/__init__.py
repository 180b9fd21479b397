"""Structured Streaming jobs over the posting change topic and landed files.

Every job keeps its progress in a checkpoint folder and writes idempotently
per micro-batch, so a stop and restart from the checkpoint gives the same
final result as one clean run.
"""
