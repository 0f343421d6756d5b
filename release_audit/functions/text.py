"""Text helpers shared by every stage: trimming, blanks, canonical header names, CSV fields."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, functions as F

# One CSV field: a quoted field ("" escapes a quote) or an unquoted run without
# commas, starting at the beginning of the line or right after a comma.
CSV_FIELD_PATTERN = r'(?<=^|,)("(?:[^"]|"")*+"|[^,]*+)'


def trimmed(col: Column) -> Column:
    """Trims ASCII spaces only; tabs and no-break spaces stay."""
    return F.trim(col)


def blank_to_null(col: Column) -> Column:
    """Trimmed text, with an empty result as NULL."""
    return F.nullif(F.trim(col), F.lit(""))


def _respell(col: Column, letters: str, others: str, full) -> Column:
    """``full(col)``, with the letters of plain ASCII text exchanged one by one.

    The first call of Spark's ``lower`` or ``upper`` in a JVM sets up case tables for all of Unicode, which
    takes many seconds. Most delivered text is ASCII and does not need them.
    """
    return F.when(col.rlike(r"[^\x00-\x7F]"), full(col)).otherwise(F.translate(col, letters, others))


def lower_case(col: Column) -> Column:
    return _respell(col, string.ascii_uppercase, string.ascii_lowercase, F.lower)


def upper_case(col: Column) -> Column:
    return _respell(col, string.ascii_lowercase, string.ascii_uppercase, F.upper)


def canonical_name(name: str) -> str:
    """Lower case; each run of characters other than a-z and 0-9 becomes '_'; outer '_' removed."""
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def canonical_name_col(col: Column) -> Column:
    """Column version of :func:`canonical_name`."""
    under = F.regexp_replace(lower_case(col), r"[^a-z0-9]+", "_")
    return F.regexp_replace(under, r"^_+|_+$", "")


def unquote_csv(col: Column) -> Column:
    """Removes the outer quotes of a quoted CSV field and undoubles inner quotes."""
    inner = col.substr(F.lit(2), F.length(col) - 2)
    return F.when(col.startswith('"') & (F.length(col) >= 2) & col.endswith('"'),
                  F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(col)


def csv_split(line: Column) -> Column:
    """Every field of one CSV line, unquoted, as array<string>; keeps the exact field count.

    Used for header lines, where the number of fields matters and a line is short.
    """
    raw = F.regexp_extract_all(line, F.lit(CSV_FIELD_PATTERN), 1)
    return F.transform(raw, unquote_csv)


def csv_record(line: Column, width: int) -> Column:
    """Parses a data line into ``width`` string fields (a struct ``_c0 .. _c{width-1}``).

    Spark's CSV parser runs in the JVM; comma separator, double-quote quoting and a
    doubled quote as escape. Missing trailing fields are NULL, extra fields dropped.
    An empty field, quoted or not, is NULL; other text is kept exactly.
    """
    schema = ", ".join(f"_c{i} STRING" for i in range(width))
    return F.from_csv(line, schema, {"sep": ",", "quote": '"', "escape": '"',
                                     "mode": "PERMISSIVE", "nullValue": ""})
