"""Job definitions. Each job takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that also write tables, reports or fitted parameters take an ``output_dir``, which defaults to a
new folder under ``spark.checkpoint.dir``. A ``.sql`` file next to a job defines its expected result in
DuckDB SQL, serving as both documentation and a test reference; ``views`` contains the shared SQL.
"""
