"""Streaming and incremental jobs.

Sources are read with Structured Streaming's file source, so each run picks up
only files it has not seen; progress lives in a checkpoint folder under the
session's shared checkpoint directory, and a restarted job resumes from it.
Sinks are written so that replaying a micro-batch after a failure leaves them
unchanged.
"""
