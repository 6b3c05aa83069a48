"""Ready-to-run queries. Each takes a session and a folder of recorded tables.

The modules here only connect sources to analyses, models, tables and jobs. Where SQL can state a
query's result, `sql/` has a file of the same name that does so, and the tests hold the query to it.
"""
