"""Structured Streaming jobs with exactly-once file outputs.

Every job reads a file landing as a stream and writes its outputs in ``foreachBatch``, one folder
per output and batch id, each replaced wholly when the batch runs.  Spark commits a batch only
after the function returns, so a batch interrupted part-way is replayed on restart and rewrites
its own folders instead of adding rows: outputs stay exactly-once without a transactional sink.
"""
