"""Column expressions: parsing of delivered text and calendar arithmetic. All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from meterframe.functions.calendar import (
    annual_harmonics,
    day_bucket,
    day_of_week_sunday0,
    day_of_year,
    epoch_day,
    hour_of_day,
    weekday_flags,
    weekday_monday0,
    year_month,
)
from meterframe.functions.parsing import (
    measure_class,
    parse_date,
    parse_datetime,
    parse_measure,
    undated_reason,
)

__all__ = [
    "annual_harmonics",
    "day_bucket",
    "day_of_week_sunday0",
    "day_of_year",
    "epoch_day",
    "hour_of_day",
    "measure_class",
    "parse_date",
    "parse_datetime",
    "parse_measure",
    "undated_reason",
    "weekday_flags",
    "weekday_monday0",
    "year_month",
]
