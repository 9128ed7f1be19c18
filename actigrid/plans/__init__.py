"""The named jobs. Each is a function ``(spark, root) -> DataFrame`` that reads the study
tables from folder ``root`` and returns its result without collecting it."""
