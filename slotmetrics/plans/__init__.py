"""Job entry points. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that persist data also take ``warehouse``, the output directory, which defaults to a new directory
under ``spark.checkpoint.dir``. ``sql`` contains portable equivalents of the jobs, used by the tests.
"""
