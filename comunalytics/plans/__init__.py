"""End-to-end jobs over a folder of input tables.

Each job takes the Spark session and the folder holding the input tables
(``<name>.parquet``) and returns the result DataFrame. Jobs that publish a
table also take an optional output path.
"""
