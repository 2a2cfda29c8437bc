"""Property-development analytics on Apache Spark.

Tenant-scoped listings and searches, dashboards, payment and construction
progress roll-ups (batch and Structured Streaming), data-quality checks and
bulk inserts, patches and deletes over a group of developer companies, all
expressed as DataFrame operations.

Layout:

* ``sources``   - declared schemas, table loading, JDBC, JSON and file sinks
* ``functions`` - column expressions (percent paid, build status, search, JSON bodies)
* ``operators`` - reusable DataFrame operators (scoping, paging, roll-ups, checks, changes)
* ``plans``     - named jobs built from the operators; each has a ``*_job(spark, data_dir)``
* ``streaming`` - Structured Streaming versions of the roll-ups and the rate report
"""

from estate_analytics.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
