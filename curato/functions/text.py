"""String expressions: CSV field splitting, digit checks, repairs and text rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after a leading comma: a double-quoted run (a quote inside is doubled)
# that ends at a comma or the end of the line, or else any run of non-comma characters.
# Prepending a comma to the line makes every match non-empty, so empty fields are kept.
_CSV_FIELD = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'


def csv_fields(line: Column | str) -> Column:
    """Split one CSV line (comma separator, double-quote quoting) into its fields.

    Quotes around a field are removed and doubled quotes inside it become one;
    a quoted field may hold commas. An empty line gives one empty field.
    """
    line = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def split_plain(line: Column | str, sep: str = ",") -> Column:
    """Split on a literal separator with no quoting; trailing empty fields are kept."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, _regex_quote(sep), -1)


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def blank_to_null(c: Column) -> Column:
    """Empty string as null; other values, space-only ones included, unchanged."""
    return F.when(c != "", c)


def digits_only(c: Column, min_len: int = 1, max_len: int = 18) -> Column:
    """True when the whole value is `min_len`..`max_len` ASCII digits."""
    return c.rlike(rf"^[0-9]{{{min_len},{max_len}}}\z")


def int_if_digits(c: Column, type_name: str, max_len: int) -> Column:
    """The value as `type_name` when it is 1..`max_len` ASCII digits that fit, else null."""
    return F.when(digits_only(c, 1, max_len), c.try_cast(type_name))


def number_if_digits(c: Column, type_name: str) -> Column:
    """The value as `type_name` when it is all ASCII digits and fits the type, else null."""
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast(type_name))


def repair_numeric(
    c: Column,
    letters_to: str = "0",
    strip_chars: str = "-,~.#!",
    type_name: str = "int",
    max_digits: int = 9,
) -> Column:
    """Turn each ASCII letter into `letters_to`, drop `strip_chars`, then read digits.

    '4-2' gives 42, 'ten' gives 0; anything that is not then 1..`max_digits`
    ASCII digits gives null.
    """
    lettered = F.regexp_replace(c, r"[A-Za-z]", letters_to)
    stripped = F.regexp_replace(lettered, "[" + _regex_quote(strip_chars) + "]", "")
    return int_if_digits(stripped, type_name, max_digits)


def keep_ascii_words(c: Column) -> Column:
    """Remove every character other than ASCII letters, ASCII digits and (Unicode) white space."""
    return F.regexp_replace(c, r"(?U)[^A-Za-z0-9\s]", "")


# Spending categories: the first rule whose keyword occurs in the lower-cased,
# cleaned description wins; anything else is 'Others'.
SPENDING_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("amazon",), "Shopping"),
    (("uber",), "Transport"),
    (("salary",), "Income"),
    (("restaurant", "food"), "Dining"),
    (("electricity", "bill"), "Utilities"),
)


def categorize_description(
    description: Column,
    rules: Sequence[tuple[Sequence[str], str]] = SPENDING_RULES,
    default: str = "Others",
) -> Column:
    """Category of a description by substring keywords, first matching rule wins."""
    lowered = F.lower(description)
    expr = None
    for words, label in rules:
        cond = None
        for w in words:
            hit = lowered.contains(w)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def word_terms(c: Column) -> Column:
    """Lower-cased runs of two or more letters, digits or underscores, as an array."""
    return F.regexp_extract_all(F.lower(c), F.lit(r"(?U)[\w]{2,}"), 0)
