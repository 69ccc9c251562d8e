"""Credit risk batch jobs, composed from the operators.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job can be expressed in SQL, the sibling ``duckdb_sql`` module
holds a reference query, and the tests compare the two results.
"""
