"""The airline on-time record layout and its parsers.

A delivered flight file holds one record per line: 29 comma-separated fields,
no quoting, ``NA`` for missing. Files start with a header line (field 0 is
``Year``) and may repeat it; lines may end in a carriage return; some lines
are blank, truncated, or junk.

Two readings are offered:

* :func:`ontime_records` is the lenient reading used for analysis. Any line
  with exactly 29 fields whose field 0 is not ``Year`` is a record; a numeric
  field that is ``NA``, empty or not a whole number is null.
* :func:`classify_lines` / :func:`typed_records` are the strict reading used
  when loading a typed table: a record line must also carry a whole number
  (or ``NA`` / empty) in every numeric field, and anything else is
  quarantined.

Both are lazy column expressions; Catalyst prunes the fields a query does not
use, so a query on four fields parses four fields.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.fields import (
    double_value,
    field,
    field_count,
    int_value,
    split_fields,
    strip_one_cr,
    text_value,
)

# The 29 fields of a record line, in file order (position 0 first), with the
# Spark type each is read as.
ONTIME_FIELDS = [
    ("year", "int"),
    ("month", "int"),
    ("day_of_month", "int"),
    ("day_of_week", "int"),
    ("dep_time", "int"),
    ("crs_dep_time", "int"),
    ("arr_time", "int"),
    ("crs_arr_time", "int"),
    ("carrier", "string"),
    ("flight_num", "int"),
    ("tail_num", "string"),
    ("actual_elapsed_time", "int"),
    ("crs_elapsed_time", "int"),
    ("air_time", "int"),
    ("arr_delay", "double"),
    ("dep_delay", "double"),
    ("origin", "string"),
    ("dest", "string"),
    ("distance", "double"),
    ("taxi_in", "int"),
    ("taxi_out", "int"),
    ("cancelled", "int"),
    ("cancellation_code", "string"),
    ("diverted", "int"),
    ("carrier_delay", "int"),
    ("weather_delay", "int"),
    ("nas_delay", "int"),
    ("security_delay", "int"),
    ("late_aircraft_delay", "int"),
]
N_FIELDS = len(ONTIME_FIELDS)
FIELD_NAMES = [name for name, _ in ONTIME_FIELDS]
POSITION = {name: i for i, name in enumerate(FIELD_NAMES)}
NUMERIC_POSITIONS = [i for i, (_, kind) in enumerate(ONTIME_FIELDS) if kind != "string"]
HEADER_FIELD0 = "Year"

# Line kinds reported by the validator.
KIND_HEADER = "header"
KIND_RECORD = "record"
KIND_BAD_NUMBER = "bad_number"
KIND_MALFORMED = "malformed"

# One anchored pattern that accepts exactly the strict record lines: each
# numeric field is NA, empty or a whole number; text fields hold no comma.
_NUM = r"(?:NA|-?[0-9]+)?"
_TEXT = r"[^,]*"
STRICT_RECORD_PATTERN = "^" + ",".join(
    _TEXT if kind == "string" else _NUM for _, kind in ONTIME_FIELDS) + r"\z"

# Typed table schema as a DDL string (key columns first).
TYPED_SCHEMA_DDL = ", ".join(f"{name} {kind}" for name, kind in ONTIME_FIELDS)


def typed_field(parts: Column, name: str, checked: bool = False) -> Column:
    """Field ``name`` read from a split record as its declared type.

    With ``checked`` the line already passed :data:`STRICT_RECORD_PATTERN`,
    so a numeric field is ``NA``, empty or a whole number and needs no
    further pattern test.
    """
    i = POSITION[name]
    kind = ONTIME_FIELDS[i][1]
    raw = field(parts, i)
    if kind == "string":
        return text_value(raw)
    if checked:
        return F.when((raw != F.lit("NA")) & (raw != F.lit("")), raw.try_cast(kind))
    if kind == "double":
        return double_value(raw)
    return int_value(raw)


def is_record_line(line: Column) -> Column:
    """29 fields and not a header: the lenient record test on a stripped line."""
    return (field_count(line) == F.lit(N_FIELDS)) & ~line.startswith(HEADER_FIELD0 + ",")


def line_kind(line: Column) -> Column:
    """Classify a stripped line as header, record, bad_number or malformed."""
    has_29 = field_count(line) == F.lit(N_FIELDS)
    return (F.when(has_29 & line.startswith(HEADER_FIELD0 + ","), F.lit(KIND_HEADER))
            .when(line.rlike(STRICT_RECORD_PATTERN), F.lit(KIND_RECORD))
            .when(has_29, F.lit(KIND_BAD_NUMBER))
            .otherwise(F.lit(KIND_MALFORMED)))


def ontime_records(lines: DataFrame, value_col: str = "value",
                   keep: tuple[str, ...] = ("src_file", "line_no", "value"),
                   fields: list[str] | None = None) -> DataFrame:
    """Lenient typed view of the record lines of ``lines``.

    Returns the ``keep`` columns, ``line`` (the text less one trailing
    carriage return) and the requested ``fields`` (all 29 by default).
    Repeated lines stay as separate records.

    The record test runs on the raw text (a trailing carriage return holds no
    comma and cannot change the first field), so it is a cheap scan filter.
    The typed fields then come out of a one-row ``inline`` generator:
    Catalyst cannot push a later filter on a field below a generator, so a
    filter such as ``origin = 'SFO'`` tests the parsed value instead of
    re-splitting and re-checking the line; each line is split once.
    """
    wanted = fields or FIELD_NAMES
    recs = lines.filter(is_record_line(F.col(value_col)))
    stripped = recs.select(*keep, strip_one_cr(F.col(value_col)).alias("line"))
    parts = stripped.select(*keep, "line", split_fields(F.col("line")).alias("_parts"))
    typed = F.struct(*[typed_field(F.col("_parts"), name).alias(name) for name in wanted])
    return parts.select(*keep, "line", F.inline(F.array(typed)))


def record_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The record lines' text as one column ``line``, less one trailing
    carriage return; repeated lines are kept."""
    return lines.where(is_record_line(F.col(value_col))).select(strip_one_cr(F.col(value_col)).alias("line"))


def record_fields(lines: DataFrame, row: Callable[[Column], Column]) -> DataFrame:
    """Columns made from the fields of every record line exactly as written.

    ``row`` gets the array of the 29 fields and returns a struct; its members
    become the columns. As in :func:`ontime_records`, a line is split once.
    """
    parts = record_lines(lines).select(split_fields(F.col("line")).alias("_parts"))
    return parts.select(F.inline(F.array(row(F.col("_parts")))))


def classify_lines(lines: DataFrame, value_col: str = "value",
                   keep: tuple[str, ...] = ("src_file", "line_no", "value")) -> DataFrame:
    """Every line with its ``kind``; nothing is dropped."""
    return lines.select(*keep, line_kind(strip_one_cr(F.col(value_col))).alias("kind"))


def is_header_line(line: Column) -> Column:
    """29 fields and field 0 is ``Year`` (on raw or stripped text alike)."""
    return (field_count(line) == F.lit(N_FIELDS)) & line.startswith(HEADER_FIELD0 + ",")


def typed_records(lines: DataFrame, key_cols: tuple[str, ...] = ("src_file", "line_no"),
                  value_col: str = "value") -> DataFrame:
    """Strict reading with a status for every non-header line.

    ``status`` is ``record`` for lines that parse completely (their 29 typed
    fields are filled) and ``quarantine`` for every other non-header line
    (the typed fields are null and ``raw`` and ``reason`` say why). Header
    lines are dropped. One pass, no shuffle; each line is classified and
    split once (the typed row comes out of a generator, see
    :func:`ontime_records`).
    """
    body = lines.filter(~is_header_line(F.col(value_col)))
    staged = body.select(*key_cols, F.col(value_col).alias("raw"),
                         strip_one_cr(F.col(value_col)).alias("line"))
    staged = staged.select(*key_cols, "raw", line_kind(F.col("line")).alias("kind"),
                           split_fields(F.col("line")).alias("_parts"))
    is_rec = F.col("kind") == F.lit(KIND_RECORD)
    row = F.struct(
        *[F.when(is_rec, typed_field(F.col("_parts"), name, checked=True)).alias(name)
          for name in FIELD_NAMES],
        F.when(is_rec, F.lit("record")).otherwise(F.lit("quarantine")).alias("status"),
        F.when(~is_rec, F.col("raw")).alias("raw"),
        F.when(~is_rec, F.col("kind")).alias("reason"))
    return staged.select(*key_cols, F.inline(F.array(row)))
