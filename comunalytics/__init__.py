"""Territorial vulnerability analytics on Spark.

The package is a library of DataFrame-to-DataFrame jobs:

* ``functions``  Column helpers (name folding, tolerant parsing, distances, hash slots).
* ``sources``    Declared-schema readers and writers (tables, CSV readings, workbooks, GeoJSON, metrics).
* ``operators``  Reusable operators: telemetry roll-ups, survey reshaping, panels and indices,
                 rankings, budget allocation, scenario reports, boundary matching, models.
* ``plans``      End-to-end jobs over a folder of input tables, one function per published result.
* ``streaming``  Incremental jobs built on Structured Streaming.
"""

__version__ = "0.1.0"
