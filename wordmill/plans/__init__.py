"""Jobs: each public function runs one report or job over named tables in a folder.

Functions taking ``(spark, data_dir)`` read ``{data_dir}/{table}.parquet`` and
return the result DataFrame.  The work itself lives in functions that take and
return DataFrames, so they can be reused on any input and tested on small rows.
"""
