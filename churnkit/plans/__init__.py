"""Jobs and reports as functions of (spark, data_dir) that return DataFrames."""
