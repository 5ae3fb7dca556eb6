"""Structured Streaming forms of the order and line loads and a running
order count, each exactly-once through a checkpoint and per-batch commits."""
