"""Entry points for all jobs and reports, each of the form ``plan(spark, data_dir) -> DataFrame``.

``data_dir`` contains the source tables (see :mod:`tillhouse.sources.datasets`). Plans that maintain
tables write to a new scratch directory, so they can be run on production data without modifying
production tables.
"""
