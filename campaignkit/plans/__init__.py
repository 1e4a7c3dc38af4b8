"""End-to-end jobs and named queries.

Every named query takes ``(spark, tables_dir)``, reads the stored tables from
``tables_dir`` and returns a DataFrame. Jobs that publish tables write them
under a fresh folder inside ``spark.checkpoint.dir`` and return what they wrote.
"""
