"""pixelflow: ecommerce tracking-event analytics on Apache Spark.

The package turns browser tracking data into analytics tables with DataFrames,
Spark SQL and Structured Streaming:

* ``functions``  column expressions (JSON payloads, query strings, identity rules)
* ``operators``  DataFrame-to-DataFrame steps (collect, enrich, contacts, reports)
* ``sources``    reading and writing the stored tables
* ``plans``      end-to-end jobs and named reports over a folder of tables
* ``streaming``  the same jobs as Structured Streaming queries
"""

__version__ = "0.1.0"
