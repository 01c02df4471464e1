"""Structured Streaming jobs that keep a published table up to date.

Results are independent of input arrival order and micro-batch boundaries.
"""
