"""Structured Streaming jobs built on the same operators as the batch jobs.

Retries can arrive weeks late and late data must not be dropped, so a watermark cannot bound the
state store. These jobs persist their state in stored tables instead and merge each micro-batch
idempotently. Combined with the streaming checkpoint, this provides exactly-once semantics across
failures and restarts.
"""
