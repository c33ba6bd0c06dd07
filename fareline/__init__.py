"""fareline: taxi trip analytics on Spark.

Every report is a function from DataFrames (trips and the lookups it needs)
to one lazy DataFrame plan. Nothing is collected to the driver; the caller's
action (``write_report``, ``count``, ``collect``) runs the plan.

Subpackages:

* ``sources``   -- declared schemas, table readers, report writers, staging.
* ``functions`` -- Column expressions (period arithmetic, labels, ratios).
* ``operators`` -- reusable DataFrame operators (lookups, ranking, graph
  iteration) that know no trip column names.
* ``plans``     -- the reports themselves, plus runnable jobs taking
  ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming jobs over landed trip files.
"""

__version__ = "0.1.0"
