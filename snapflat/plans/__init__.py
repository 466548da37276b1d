"""Jobs: each function reads the tables of a data folder and returns one result DataFrame.

Functions take ``(spark, base)`` where ``base`` is the folder holding the
``<table>.parquet`` inputs, so a job can be pointed at any copy of the data.
Where a job's answer can be stated as plain SQL over the same tables, the SQL
sits beside it as a module constant named after what it computes; the tests
run it in DuckDB and compare.
"""
