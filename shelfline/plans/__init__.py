"""Read-only reports. Each takes ``(spark, source, ...)`` and returns a DataFrame.

``source`` is a directory of tables, an open ``Database``, or a mapping from table names to DataFrames.
"""
