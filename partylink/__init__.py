"""Record linkage of two sanctions lists on Spark.

The package links parties (organisations and people) written down
independently by two publishers: it flattens nested party records, turns
free-text birth dates into date intervals, joins names within a small edit
distance without comparing every pair, scores and ranks candidates, and
reports conflicts, duplicates and review statistics.  Every step is a
DataFrame transformation, so Spark plans, partitions and shuffles the work.

Sub-packages:

* ``sources``   -- declared schemas and readers/writers (Parquet, JSON Lines, TSV)
* ``functions`` -- Column expressions (normalisation, date intervals, scores)
* ``operators`` -- reusable DataFrame operators (expansion, similarity join,
  best-per-group, conflicts, connected components)
* ``plans``     -- the matching jobs and reports built from the operators
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
