"""End-to-end analyses, one package per domain.

In each package, the topic modules contain DataFrame transformations. `queries` applies them to the tables in a data
directory and returns one result per query, `jobs` writes a result along with its reports, and `sql` provides
independent DuckDB reference queries that the tests use to verify exact results.
"""
