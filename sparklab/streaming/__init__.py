"""Incremental jobs: restartable ingest and running counts on Structured Streaming.

Every job keeps what it has done so far in its output folder, so a stop and
restart resumes where it left off: no line is lost and none is counted twice.
"""
