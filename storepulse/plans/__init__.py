"""Jobs over the platform's raw tables. Each job takes a SparkSession and the folder holding
the tables (``<root>/<table>.parquet``), plus its parameters, and returns a lazy DataFrame."""
