"""Structured Streaming jobs that update stored tables as documents arrive.

No job uses a watermark, so late sales are never dropped. Each job resumes from its checkpoint
on restart and writes idempotently, so replaying a batch is safe.
"""
