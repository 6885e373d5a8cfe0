"""Structured Streaming pipelines over the landing zone.

Every pipeline reads the landing folder as a file stream with a checkpoint, so
a run picks up only files landed since the previous one and a stopped run
resumes where it left off. With ``trigger(availableNow=True)`` the same code is
the incremental batch job.
"""
