"""Jobs: each builds a whole plan from the source tables under a base folder.

Every job takes ``(spark, base)`` plus optional parameters and returns a
DataFrame. Jobs that must persist a table write it under the session's shared
checkpoint folder (``spark.checkpoint.dir``), which is reachable from every
executor and survives executor loss.
"""
