"""Ready-to-run queries and jobs. Each takes ``(spark, data_dir)`` and keyword options and returns a DataFrame.

Plans that persist tables accept a ``database`` in the session catalog. If it is omitted, they use a new,
empty database in the shared directory, so a trial run never affects existing data.
"""
