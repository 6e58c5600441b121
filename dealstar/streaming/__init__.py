"""Structured Streaming versions of the ingest and loads, for workbooks that
land continuously. Each stream keeps its progress in a checkpoint folder, so
a restart neither loses nor repeats rows."""
