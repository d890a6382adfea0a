"""Column functions: local time, form decoding and log JSON handling."""

from shoppulse.functions.timecols import (
    day_bounds_utc,
    epoch_millis,
    local_date,
    local_hour,
    local_millis,
    parse_day,
    previous_day,
    business_date,
)
from shoppulse.functions.forms import form_field, form_decode, decode_problem
from shoppulse.functions.logjson import parse_log, log_problem, stamped_json, json_text, json_int

__all__ = [
    "day_bounds_utc", "epoch_millis", "local_date", "local_hour", "local_millis", "parse_day",
    "previous_day", "business_date", "form_field", "form_decode", "decode_problem", "parse_log",
    "log_problem", "stamped_json", "json_text", "json_int",
]
from shoppulse.functions.columns import computed_once

__all__.append("computed_once")
