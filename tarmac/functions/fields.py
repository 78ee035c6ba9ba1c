"""Column expressions for comma-delimited text with no quoting.

Delivered lines are split on a single-character separator, fields are read by
position (from 0), and missing values are spelled ``NA`` or left empty. All of
these are native Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: digits with an optional leading minus sign, nothing else.
# (\z, unlike $, does not match before a final line terminator.)
WHOLE_NUMBER = r"^-?[0-9]+\z"
# The spelling of a missing value in delivered files.
MISSING = "NA"


def strip_one_cr(c: Column) -> Column:
    """Remove exactly one trailing carriage return, if present."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def field_count(line: Column, sep: str = ",") -> Column:
    """Number of ``sep``-separated fields in ``line`` (an empty line has one).

    Counting separators avoids building the split array, which keeps a filter
    on the field count cheap when pushed ahead of the parse.
    """
    return F.length(line) - F.length(F.replace(line, F.lit(sep), F.lit(""))) + 1


def split_fields(line: Column, sep: str = ",") -> Column:
    """All fields of ``line``, trailing empty fields included."""
    return F.split(line, sep, -1)


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (from 0) of an array of fields; null past the end."""
    return F.get(parts, i)


def text_value(raw: Column) -> Column:
    """Text as written; ``NA`` and the empty string mean missing."""
    return F.when((raw != F.lit(MISSING)) & (raw != F.lit("")), raw)


def is_whole_number(raw: Column) -> Column:
    """Digits with an optional leading minus sign, and nothing else."""
    return raw.rlike(WHOLE_NUMBER)


def int_value(raw: Column) -> Column:
    """A whole number as int; ``NA``, empty or anything else gives null.

    Spark's own cast would trim spaces and truncate ``14.0``; both must be
    treated as unusable, so the text is checked first. Values beyond the int
    range also give null instead of failing the job.
    """
    return F.when(is_whole_number(raw), raw.try_cast("int"))


def long_value(raw: Column) -> Column:
    """A whole number as bigint; anything else gives null."""
    return F.when(is_whole_number(raw), raw.try_cast("bigint"))


def double_value(raw: Column) -> Column:
    """A whole number read as a double; anything else gives null."""
    return F.when(is_whole_number(raw), raw.try_cast("double"))


def usable_number(raw: Column) -> Column:
    """True when a numeric field is missing (``NA`` / empty) or a whole number."""
    return (raw == F.lit(MISSING)) | (raw == F.lit("")) | is_whole_number(raw)


def compound_key(*cols: Column | str, sep: str = "-") -> Column:
    """A display label joining key fields; group on the columns themselves,
    since the label skips nulls."""
    return F.concat_ws(sep, *cols)
