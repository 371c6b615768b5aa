"""Structured Streaming jobs.

Each job reads its source with ``readStream``, keeps progress in a checkpoint folder and
writes through ``foreachBatch`` into folders named by micro-batch id, overwriting that
folder on a replay.  A restarted query therefore neither loses nor duplicates a
micro-batch, and readers see one consistent table.
"""
