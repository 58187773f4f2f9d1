"""Entry points that expose every job as a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables of :data:`orderlake.schemas.INPUT_TABLES` as
``<name>.parquet``. Jobs that write tables do so in a new lake under the shared scratch directory.
The ``*_SQL`` constant next to a query is an independent reference implementation in DuckDB SQL.
"""
