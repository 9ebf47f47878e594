"""Jobs and reports. Each public query function takes (spark, data_dir) and returns a DataFrame.

`data_dir` is the folder holding the landed tables as `<name>.parquet`.
"""
