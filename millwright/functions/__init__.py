"""Column-expression helpers shared by every operator."""

from millwright.functions.numeric import (
    half_even,
    iavg,
    mean_double,
    mean_half_up,
    pct,
    round_half_up,
)
from millwright.functions.time import (
    AS_OF,
    as_of_date,
    as_of_timestamp,
    day_boundaries,
    elapsed_days_floor,
    elapsed_hours,
    elapsed_minutes,
    hour_boundaries,
    minute_boundaries,
    month_start,
)

__all__ = [
    "AS_OF",
    "as_of_date",
    "as_of_timestamp",
    "day_boundaries",
    "elapsed_days_floor",
    "elapsed_hours",
    "elapsed_minutes",
    "half_even",
    "hour_boundaries",
    "iavg",
    "mean_double",
    "mean_half_up",
    "minute_boundaries",
    "month_start",
    "pct",
    "round_half_up",
]
