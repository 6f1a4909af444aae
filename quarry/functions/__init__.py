"""Column expressions: native Spark expressions that run inside whole-stage code generation."""

from quarry.functions.columns import (
    age_years,
    bucket_ranges,
    contains_all,
    contains_any,
    elapsed_seconds,
    fill_missing,
    format_day,
    map_labels,
    negate_between,
    not_constant,
    ntz_text,
    replace_value,
    strip_non_ascii,
    text_length,
)
