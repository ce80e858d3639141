"""Column expressions shared by the operators (series keys, time buckets,
durations, name handling, XML shredding)."""

from fleetlens.functions.columns import (
    DEFAULT_INSTANCE_NAME, PATH_UNSAFE_CHARS, bucket_ceil, bucket_floor, duration_text,
    epoch_seconds, floor_at_zero, is_finite, label, like_literal, percent_pattern_to_like,
    remove_path_unsafe, seconds_between, series_key, sorted_labels, star_pattern_to_like,
    utc_date)

__all__ = [
    "DEFAULT_INSTANCE_NAME", "PATH_UNSAFE_CHARS", "bucket_ceil", "bucket_floor",
    "duration_text", "epoch_seconds", "floor_at_zero", "is_finite", "label", "like_literal",
    "percent_pattern_to_like", "remove_path_unsafe", "seconds_between", "series_key",
    "sorted_labels", "star_pattern_to_like", "utc_date",
]
