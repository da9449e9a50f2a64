"""End-to-end jobs.  Each public job takes ``(spark, tables_dir)`` plus keyword
parameters, reads the tables it needs from ``tables_dir`` and returns a
DataFrame.  Jobs that store rows also take a ``store`` (see
``sources.store``) and return the rows they inserted."""
