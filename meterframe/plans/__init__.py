"""End-to-end jobs: each reads the raw tables from a folder, composes operators and returns a
DataFrame (writing tables where the job stores output). Reference SQL for DuckDB sits beside the
jobs whose results SQL can state, as ``*_SQL`` constants over the views ``raw_readings``,
``meters`` and ``gateways``."""
