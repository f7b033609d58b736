"""Jobs: each takes ``(spark, root)``, where ``root`` is the folder holding the input tables, and
returns the result as a DataFrame. Jobs that load data write under ``spark.checkpoint.dir`` and
return what they wrote, read back."""
