"""Named jobs over a data directory: each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that write tables also take a `work_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. A stream restarted with the same `work_dir` resumes from its checkpoint.

Each `*_sql` module holds DuckDB reference queries for the corresponding job module. The tests
compare each job's output against the query with the same name in uppercase.
"""
