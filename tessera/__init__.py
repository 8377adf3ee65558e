"""tessera: data-engineering jobs expressed as Spark DataFrame plans.

The package is organised by what a data team maintains:

* ``sources``   -- reading tables, landing files and replayed streams;
* ``functions`` -- column expressions (exact money sums, UTC dates, text
  formatting, keyed tokens) that stay inside Spark's code generation;
* ``operators`` -- reusable DataFrame transformations (latest row per key,
  type 2 history, as-of joins, snapshot diffs, rollups, data-quality rules,
  partition-replacing writes);
* ``plans``     -- the concrete jobs over the order/lineitem star schema, the
  user event log and the ride-hailing tables;
* ``streaming`` -- Structured Streaming jobs with watermarks and checkpoints.

Every job is a function ``(spark, data_dir, ...) -> DataFrame`` that declares
its plan and leaves the physical strategy to Catalyst and adaptive execution.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
