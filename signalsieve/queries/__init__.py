"""Predefined jobs over a data directory. Each is a function of ``(spark, data_dir)``.

The directory stores each table as ``<name>.parquet``. Jobs write only to new scratch folders, so
they are safe to rerun. To choose the output paths, call ``plans`` or ``streaming`` directly.
"""
