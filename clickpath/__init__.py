"""clickpath: clickstream path clustering and page recommendation on Spark.

The library turns a web page-view log into cleaned, ordered per-visitor page
paths, clusters visitors with k-means over length-based interest vectors,
derives a representative path per cluster and recommends pages from it.
Every step is a DataFrame-to-DataFrame function built on Spark SQL and MLlib.

Layout:

* ``clickpath.sources``   - reading and writing the log, the export table,
  the URL dictionary, saved models and cluster-path text lines.
* ``clickpath.functions`` - column expressions (view order, interest
  vectors, multiset list difference, URL sections, test-user hashing).
* ``clickpath.operators`` - DataFrame operators: profiling, cleaning,
  paths, sessions, clustering, recommendation, sketches.
* ``clickpath.plans``     - whole jobs that read a folder of tables and
  compose the operators (one function per job).
* ``clickpath.streaming`` - Structured Streaming versions of the export,
  dedup, hourly counts, daily users, path table and recommendations.
"""

__version__ = "0.1.0"
