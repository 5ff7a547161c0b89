"""funnelworks: sales-funnel and unit-economics analytics on Spark.

Raw CRM and finance exports go in; cleaned relations, a lead-level funnel,
monthly channel costs and the unit-economics reports come out.  Every step is
a DataFrame transformation built from Spark's own column functions, so the
same plans run on a laptop and on a cluster.

Layout:

* ``sources``   - declared raw schemas, table readers, CSV loader, sinks.
* ``functions`` - reusable column expressions (parsing, safe ratios, lists).
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, funnel,
  costs, metrics, merges, graph, models).
* ``plans``     - the named jobs: each takes ``(spark, data_dir)`` and returns
  a DataFrame.
* ``streaming`` - Structured Streaming versions of the change-extract jobs.
"""

from funnelworks.settings import FunnelRules, DEFAULT_RULES

__all__ = ["FunnelRules", "DEFAULT_RULES"]
