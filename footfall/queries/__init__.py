"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the tables described in :mod:`footfall.sources.tables`. Queries that need only
cleaned events also accept a run folder, which skips the cleaning step. Queries that write files
take an optional ``output_dir``, which defaults to a new folder in the scratch space.

Where a result can be specified exactly, a ``*_SQL`` constant next to the function provides a
simple reference implementation in DuckDB SQL, and the tests compare the two.
"""
