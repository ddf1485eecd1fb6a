"""Read-only queries. Each takes a SparkSession and the path to a warehouse or a directory of Parquet exports."""
