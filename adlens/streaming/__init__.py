"""Structured Streaming jobs over landed files.

Every job reads a landing folder with a file source, so the source's
checkpoint records which files were taken; a restarted query with the same
checkpoint folder picks up only new files. Sinks are either Spark's file sink
(exactly once through its commit log) or a ``foreachBatch`` writer whose
output for a micro-batch is a pure function of that batch and is written to a
folder named by the batch id, so a replayed batch overwrites itself.
"""
