"""Spark jobs that turn landed video statistics, social posts and property
listings into analysis-ready tables.

Subpackages:

* ``functions`` -- ``Column -> Column`` helpers (lenient casts, JSON decoding, UTC time parts).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (cleaning, lookups, aggregates, quantiles).
* ``sources``   -- readers and writers for the lake, the warehouse and message topics.
* ``streaming`` -- Structured Streaming runners and idempotent micro-batch sinks.
* ``plans``     -- the end-to-end jobs, one function per published table.
"""

__version__ = "0.1.0"
