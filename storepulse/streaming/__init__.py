"""Incremental versions of batch jobs over tables read as streams: state lives in Spark's
state store, progress in a checkpoint folder, and results are upserted into a table."""
