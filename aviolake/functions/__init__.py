"""Scalar and aggregate Column helpers shared by every operator."""

from aviolake.functions.rounding import mean_half_even, mean_half_up
from aviolake.functions.scalars import (
    clean_text,
    epoch_to_timestamp,
    file_slot,
    file_stamp_seconds,
    flag_or_false,
    matches_poll_file_name,
    nan_to_null,
    parse_double,
    parse_flag,
    parse_int,
    parse_long,
    snapshot_seconds,
    strip_unicode,
    timestamp_to_epoch,
    window_start,
)

__all__ = [
    "clean_text",
    "epoch_to_timestamp",
    "file_slot",
    "file_stamp_seconds",
    "flag_or_false",
    "matches_poll_file_name",
    "mean_half_even",
    "mean_half_up",
    "nan_to_null",
    "parse_double",
    "parse_flag",
    "parse_int",
    "parse_long",
    "snapshot_seconds",
    "strip_unicode",
    "timestamp_to_epoch",
    "window_start",
]
