"""Built-in jobs. Each takes a SparkSession and a market data directory, and returns a DataFrame.

Jobs that write results accept an ``output_dir`` or ``store_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs that can be expressed in SQL have a reference query alongside them for the tests.
"""
