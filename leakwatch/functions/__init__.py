"""Column helpers built from Spark built-ins: exact money, UTC time, text."""

from leakwatch.functions.money import (
    cents, percent_of, ratio_percent, money_text, plain_number_text,
)
from leakwatch.functions.sizing import bounded_broadcast
from leakwatch.functions.text import like_any
from leakwatch.functions.timeutil import (
    utc_ts, utc_date, utc_hour, hours_between, seconds_between, parse_instant,
)

__all__ = [
    "cents", "percent_of", "ratio_percent", "money_text", "plain_number_text",
    "bounded_broadcast", "like_any",
    "utc_ts", "utc_date", "utc_hour", "hours_between", "seconds_between", "parse_instant",
]
