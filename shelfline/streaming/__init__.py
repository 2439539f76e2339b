"""Structured Streaming jobs that incrementally update tables as Parquet files arrive.

Each job takes ``(spark, source, output, interval)`` and monitors ``source/<table>.parquet``. Without
``interval`` it processes the available files, stops and returns its result; rerun it with the same
``output`` to resume. With an interval, such as ``"1 minute"``, it runs until stopped. No watermark is set,
because late data is always accepted.

Streams detect new files, not commits, so they fail on a table that a job has modified in ``source``.
"""
