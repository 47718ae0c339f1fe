"""Table operators: DataFrame -> DataFrame transforms built from built-in Spark functions."""
