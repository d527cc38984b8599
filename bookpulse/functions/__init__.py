"""Column expressions shared by every layer.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from bookpulse.functions.parse import (
    blank_to_null,
    epoch_seconds_to_timestamp,
    int_part,
    strict_date,
)
from bookpulse.functions.numeric import pct, round2
from bookpulse.functions.jsonl import (
    JSON_OPTIONS,
    accepted,
    as_record_array,
    is_single_json_object,
    trim_ws,
)
