"""Column expressions. Every function takes and returns `Column`s and stays JVM-side."""
from curato.functions.dates import (
    parse_date_exact,
    parse_date_first_format,
    month_boundaries,
    month_edge_flags,
)
from curato.functions.text import (
    csv_fields,
    split_plain,
    blank_to_null,
    digits_only,
    int_if_digits,
    number_if_digits,
    repair_numeric,
    keep_ascii_words,
    categorize_description,
    word_terms,
)

__all__ = [
    "parse_date_exact",
    "parse_date_first_format",
    "month_boundaries",
    "month_edge_flags",
    "csv_fields",
    "split_plain",
    "blank_to_null",
    "digits_only",
    "int_if_digits",
    "number_if_digits",
    "repair_numeric",
    "keep_ascii_words",
    "categorize_description",
    "word_terms",
]
