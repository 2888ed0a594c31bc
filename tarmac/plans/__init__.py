"""Jobs built from the operators: ingest, silver, gold, reports, checks and
analytics. Functions named ``*_job`` or taking ``(spark, source_dir)`` read
a source folder of raw tables and return a DataFrame."""
