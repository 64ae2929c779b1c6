"""Structured Streaming jobs. Each takes ``(spark, data_dir)`` and returns the table it maintains.

Each call processes the files that have arrived since the last call with the same ``output_dir``, then
stops. Writes are idempotent per batch ID, so replaying a batch after a crash neither loses nor
duplicates rows. There are no watermarks, so late messages are never dropped.
"""
