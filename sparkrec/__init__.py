"""sparkrec: rating prediction and similar-business search as Spark DataFrame jobs.

The package is organised by the role a piece of code plays in a job:

* ``sources``   -- declared schemas, table readers, rating ingest, feed parsing, CSV/JSON I/O
* ``functions`` -- reusable column expressions (validation, flag encoding, range guards)
* ``operators`` -- DataFrame -> DataFrame building blocks (means, co-rating sums, MinHash, ...)
* ``plans``     -- end-to-end jobs, one function ``(spark, data_dir)`` per published result
* ``streaming`` -- Structured Streaming versions of ingest, statistics and scoring
"""

__version__ = "0.1.0"
