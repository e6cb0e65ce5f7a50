"""Column-level helpers: date keys, prices and message payloads, all built from Spark functions."""

from lakeworks.functions.dates import (
    date_key,
    date_range,
    day_scoped_key,
    month_start,
    to_day,
    utc_day,
)
from lakeworks.functions.prices import gross_price, net_price

__all__ = [
    "date_key", "date_range", "day_scoped_key", "month_start", "to_day", "utc_day",
    "gross_price", "net_price",
    
]
