"""Structured Streaming versions of the incremental jobs.

All three keep their running state in Spark's state store under a checkpoint
location and write through ``foreachBatch``. The current-state table takes each
batch by a merge that may be repeated. The others write into a folder partitioned
by batch id, one attempt folder per write; a batch replayed after a failure
writes a new attempt that readers take instead of the earlier one. A stop at any
point (even during a write) followed by a restart therefore neither loses nor
duplicates anything, and nothing is deleted.
"""
