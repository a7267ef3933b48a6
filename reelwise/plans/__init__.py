"""Batch jobs. Each applies the models to its inputs, writes its outputs and returns a DataFrame.

Every job is called as ``job(spark, source, output=None, settings=DEFAULTS)``. ``source`` is a
directory of ``NAME.parquet`` tables or a mapping from table name to path. If ``output`` is omitted,
the job writes to a new directory under ``spark.checkpoint.dir``.
"""
