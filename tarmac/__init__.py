"""tarmac: an incremental flight and weather warehouse built on Spark.

The package loads delivered flight and weather reports through four layers
(landing, staging, detail, mart) and answers one question at scale: what was
the weather at the origin airport when each flight was scheduled to leave?

Subpackages:

* ``functions`` - column expressions (date and time reading, rounding, weather keywords)
* ``sources``   - table reading and CSV-line parsing
* ``operators`` - generic DataFrame operators (deduplication, contracts, keys,
  validity intervals, interval joins, upserts, load markers)
* ``plans``     - the warehouse jobs and reports built from those operators
* ``streaming`` - Structured Streaming forms of the staging jobs
"""

__version__ = "0.1.0"
