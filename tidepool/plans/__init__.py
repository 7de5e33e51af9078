"""Jobs: read the input tables of a folder, compose operators, return a DataFrame.

Every job takes ``(spark, root, **parameters)`` where ``root`` is a folder
holding one ``<table>.parquet`` per input table.
"""
