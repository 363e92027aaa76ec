"""Column expressions shared by the operators: line parsing, decoding and time bucketing."""

from pagepulse.functions.access import (
    access_reject_reason,
    page_of_line,
    request_of_line,
)
from pagepulse.functions.actions import (
    action_reject_reason,
    action_tokens,
    is_long_text,
    token,
)
from pagepulse.functions.timebuckets import (
    epoch_micros,
    epoch_millis,
    floor_div,
    micros_to_timestamp,
)

__all__ = [
    "access_reject_reason",
    "action_reject_reason",
    "action_tokens",
    "epoch_micros",
    "epoch_millis",
    "floor_div",
    "is_long_text",
    "micros_to_timestamp",
    "page_of_line",
    "request_of_line",
    "token",
]
