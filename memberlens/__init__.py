"""memberlens: customer profiling, audience segmentation and growth reporting on Spark.

Every public function takes and returns ``pyspark.sql.DataFrame`` values and builds a
lazy plan; only the functions in :mod:`memberlens.sources.sinks` and the job runners in
:mod:`memberlens.plans` and :mod:`memberlens.streaming` run actions.
"""

__all__ = ["config"]
