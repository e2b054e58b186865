"""Point-of-interest analytics on Spark.

The package turns raw, versioned map amenity records into cleaned restaurant
tables, chain/independent labels, branch statistics, distance searches,
density surfaces and spatial classifiers. Everything is expressed as
DataFrame operations so that Catalyst plans it and the work runs on the
executors, never on the driver.

Layout:

* ``sources``   -- reading and writing tables and text files
* ``functions`` -- column expressions (distance, map cells, name folding)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- whole jobs: one function per named query, ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
