"""Jobs: each reads the stored tables from a folder and returns its result DataFrame.

Every job takes ``(spark, base)`` first, where ``base`` is the folder holding the tables as
``<name>.parquet``, followed by keyword parameters with production defaults.
"""
