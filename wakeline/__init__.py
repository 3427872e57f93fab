"""wakeline: trajectory analytics on Spark.

Reads position reports of moving vessels, cleans and orders them into tracks,
derives per-step motion, reduces every track to statistical, geometric,
temporal and motion features, profiles tracks, and classifies them with
stratified cross-validated boosted trees built on ``pyspark.ml``.

Sub-packages:

* ``sources``   -- point tables, per-vessel CSV track files, prediction sinks
* ``functions`` -- column builders: time parsing, Mercator projection, statistics
* ``operators`` -- DataFrame -> DataFrame operators: cleaning, ordering, steps,
  aggregates, features, profiles, data-quality checks
* ``learning``  -- folds, boosted-tree training with early stopping, evaluation
* ``plans``     -- end-to-end jobs that read tables and return results
* ``streaming`` -- incremental ingest and running per-vessel state
"""

__version__ = "0.1.0"
