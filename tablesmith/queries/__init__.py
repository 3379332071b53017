"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

The folder contains one ``<table>.parquet`` per table. Queries that run a job write to a new output folder
under ``spark.checkpoint.dir`` and return the job's main result; call the job directly to choose the folder.
"""
