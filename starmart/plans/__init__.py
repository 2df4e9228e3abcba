"""Ready-made reports and jobs, each a function of ``(spark, tables_dir)``."""
