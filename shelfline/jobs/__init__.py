"""Batch jobs that write data. Each takes ``(spark, source, output)`` unless documented otherwise.

A job reads the tables in ``source`` and publishes its changes to ``output`` as a single new version (see
``sources.database``). It returns a report of its changes, read back from the written output.
"""
