"""Column expressions shared by the models: keys, calendar keys, text cleaning, exact ratios."""

from agora.functions.columns import (
    date_key,
    decimal_ratio,
    exact_mean,
    is_valid_order,
    key_text,
    mean_double,
    month_offset,
    month_start,
    pad_zip,
    percent,
    ratio_double,
    seconds_between,
    surrogate_key,
    text_or_null,
    title_case,
    trim_spaces,
)

__all__ = [
    "date_key", "decimal_ratio", "exact_mean", "is_valid_order", "key_text", "mean_double", "month_offset",
    "month_start", "pad_zip", "percent", "ratio_double", "seconds_between", "surrogate_key", "text_or_null",
    "title_case", "trim_spaces",
]
