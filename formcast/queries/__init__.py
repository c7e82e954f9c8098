"""Predefined queries: each takes a session and the input table directory, and returns a DataFrame.

A query runs an operator or job with its default settings. Queries that write use a new store in the
shared scratch directory; call the job directly to write to a persistent location. Each module's
``_sql`` counterpart holds the equivalent DuckDB SQL, which the tests use as a reference.
"""
