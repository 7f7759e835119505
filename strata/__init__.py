"""strata: layered (raw, stage, operational) processing of company industry-code feeds on Spark.

Four feeds -- the code list, the company registry's weekly mutations, a classifier's predictions
and human annotations -- move through a raw layer (landed as delivered), a stage layer (cleaned
current state) and an operational layer (entities and code assignments with soft deletes). Every
step is a DataFrame function; I/O happens only at the edges, in ``strata.sources``.

Subpackages:

* ``functions``  -- column expressions (code slots, week dates, epoch days, validation rules)
* ``operators``  -- reusable DataFrame operators (filters, reshapes, windows, keyed merges)
* ``sources``    -- readers, writers, schemas and the table catalog
* ``plans``      -- the stage and operational jobs, the refresh, reports and checks
* ``streaming``  -- Structured Streaming versions of the incremental jobs
* ``jobs``       -- runnable queries taking ``(spark, data_dir)``
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
