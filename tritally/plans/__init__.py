"""Built-in queries. Each takes ``(spark, data_dir)`` and returns a batch DataFrame.

A query reads the tables defined in :mod:`tritally.sources.tables` and calls the library with the
parameters in :mod:`tritally.plans.defaults`. Queries that write tables or keep streaming state use
a scratch directory; call the underlying job directly to choose the output path.

Each query module has a ``<module>_sql`` counterpart with reference DuckDB SQL for its deterministic
queries. The tests compare the results of the two.
"""
