"""Jobs: each reads the source tables from a data folder and returns its result.

A job takes `(spark, data_dir)`. Jobs that must write a table write it under
the session's output root (see `cargolens.sources.locations`) and return the
table read back.
"""
