"""Streaming jobs that update tables incrementally as files arrive.

Each job is called like a batch job. It processes the files that have arrived since its last run
with the same output folder, in micro-batches of ``files_per_batch``, and returns the updated
table. With ``poll_seconds`` it keeps polling for new files until it is stopped.

There are no watermarks: late data is never dropped, and the result is independent of arrival order
and batch boundaries.
"""
