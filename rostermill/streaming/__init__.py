"""Structured Streaming jobs: edits, directory versions and new legacy records as streams.

Every stream writes through ``foreachBatch``: each micro-batch's output goes to
a Parquet folder of its own. A batch that Spark repeats after a crash is
skipped if its folder is complete, so restarts neither lose nor repeat work;
the stream checkpoint tells Spark where to resume reading.
"""
