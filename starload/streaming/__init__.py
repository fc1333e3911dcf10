"""Structured Streaming jobs over staged lines, status writes and hire rows.

Every job reads its source as a stream of files, keeps its progress in a
checkpoint under the session's shared working folder, and writes results
that replaying a micro-batch cannot change: aggregates go to an epoch-tagged
changelog read back as the latest row per key, and loads skip batches that
already succeeded.
"""
