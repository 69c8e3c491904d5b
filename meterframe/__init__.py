"""meterframe: Spark DataFrame operators and jobs for household electricity meter readings.

Raw minute readings arrive as delimited text delivered by collectors. The library cleans them into a
typed Parquet table and computes daily, monthly, hourly and weekday rollups, variability statistics,
peak days, normalised load profiles, per-zone energy shares, data-quality reports and a
trend-and-season regression of daily energy, all as Spark plans built from built-in expressions.
Every operator takes and returns a DataFrame; only sinks, model fitting and streaming jobs run actions.
"""

__version__ = "0.1.0"
