"""Entry points that expose each job as a function of `(spark, data_dir)` returning its result.

`data_dir` is a folder of input tables in the layout `InputTables` expects. These functions supply default parameters
and write any output to scratch space, so they are the quickest way to try a job or query a data folder. To persist
the output, call the jobs in `plans` and `streaming` with your own folders.

The `sql` folder contains plain DuckDB SQL reference implementations of most queries, which the tests compare against.
"""
