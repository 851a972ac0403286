"""Jobs that prepare text for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to
the text tables.  Python runs only inside tasks, on Arrow batches; Spark
partitions, shuffles and stores the data."""
