"""Typing of raw text by contract data type, and detection of the repairs that typing makes.

Every function returns a built-in Column expression, so typing a release is one
projection that stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, functions as F

from release_audit.functions.text import blank_to_null, upper_case

# Plain decimal text: optional sign, digits, optional fraction. Spark would also
# accept forms such as '1d', '0x1p3' or 'NaN', which are not numbers here.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
SHORT_ZIP_PATTERN = r"^[0-9]{3,4}\z"

# strftime directives that dates may use, and the Spark pattern letters that parse them;
# single letters accept one or two digits.
_STRFTIME = {"Y": "yyyy", "m": "M", "d": "d", "H": "H", "M": "m", "S": "s"}
# The digits each directive accepts: four for the year, one or two for the rest.
_SHAPES = {"Y": "[0-9]{4}", "m": "[0-9]{1,2}", "d": "[0-9]{1,2}", "H": "[0-9]{1,2}", "M": "[0-9]{1,2}",
           "S": "[0-9]{1,2}"}

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def spark_date_pattern(strftime_format: str) -> str:
    """Translates a strftime format such as '%m/%d/%Y' to a Spark datetime pattern."""
    out, i, literal = [], 0, []

    def flush() -> None:
        if literal:
            text = "".join(literal)
            out.append("'" + text.replace("'", "''") + "'" if any(c.isalpha() for c in text) else text)
            literal.clear()

    while i < len(strftime_format):
        ch = strftime_format[i]
        if ch == "%":
            if i + 1 >= len(strftime_format) or strftime_format[i + 1] not in _STRFTIME:
                raise ValueError(f"unsupported date directive in {strftime_format!r}")
            flush()
            out.append(_STRFTIME[strftime_format[i + 1]])
            i += 2
        else:
            literal.append(ch)
            i += 1
    flush()
    return "".join(out)


def date_shape(strftime_format: str) -> str:
    """A regular expression for the text a strftime format can match, digits counted."""
    out, i = ["^"], 0
    while i < len(strftime_format):
        ch = strftime_format[i]
        if ch == "%":
            if i + 1 >= len(strftime_format) or strftime_format[i + 1] not in _SHAPES:
                raise ValueError(f"unsupported date directive in {strftime_format!r}")
            out.append(_SHAPES[strftime_format[i + 1]])
            i += 2
        else:
            out.append(re.escape(ch))
            i += 1
    out.append(r"\z")
    return "".join(out)


def to_string(raw: Column) -> Column:
    return blank_to_null(raw)


def to_date(raw: Column, formats: Sequence[str]) -> Column:
    """The first format that parses the whole trimmed text wins; time of day is dropped."""
    text = blank_to_null(raw)
    if not formats:
        return F.lit(None).cast("date")
    # A format is tried only on text of its shape: cheaper than a failed parse, and the
    # digit counts of the strftime directives hold exactly.
    return F.coalesce(*[F.when(text.rlike(date_shape(f)), F.try_to_date(text, spark_date_pattern(f)))
                        for f in formats])


def to_number(raw: Column) -> Column:
    text = blank_to_null(raw)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def to_integer(raw: Column) -> Column:
    """Through double, rounded half to even; NULL beyond 32 bits."""
    value = F.bround(to_number(raw), 0)
    return F.when(value.between(INT_MIN, INT_MAX), value.cast("int"))


def to_boolean(raw: Column, true_values: Sequence[str], false_values: Sequence[str]) -> Column:
    token = upper_case(blank_to_null(raw))
    return (F.when(token.isin(*true_values), F.lit(True))
            .when(token.isin(*false_values), F.lit(False)))


def to_zip(raw: Column) -> Column:
    """Three or four digits are padded to five with zeros; anything else keeps its first five characters."""
    text = blank_to_null(raw)
    return F.when(text.rlike(SHORT_ZIP_PATTERN), F.lpad(text, 5, "0")).otherwise(F.substring(text, 1, 5))


def to_status(raw: Column, mapping: Mapping[str, str]) -> Column:
    """Respells exact, case-sensitive matches of the trimmed text; other values pass through."""
    text = blank_to_null(raw)
    if not mapping:
        return text
    expr = None
    for src, dst in mapping.items():
        expr = (F.when(text == src, F.lit(dst)) if expr is None
                else expr.when(text == src, F.lit(dst)))
    return expr.otherwise(text)


def strip_float_suffix(raw: Column) -> Column:
    """An identifier that a spreadsheet printed as '12345.0' goes back to '12345'."""
    text = F.trim(raw)
    return F.when(text.endswith(".0"), text.substr(F.lit(1), F.length(text) - 2)).otherwise(raw)


SPARK_TYPES = {"string": "string", "date": "date", "number": "double", "integer": "int",
               "boolean": "boolean", "zip": "string", "status": "string"}


def typed_value(raw: Column, data_type: str, *, date_formats: Sequence[str] = (),
                boolean_true: Sequence[str] = (), boolean_false: Sequence[str] = (),
                status_map: Mapping[str, str] | None = None) -> Column:
    """Types one raw text column by its contract data type."""
    if data_type == "string":
        return to_string(raw)
    if data_type == "date":
        return to_date(raw, date_formats)
    if data_type == "number":
        return to_number(raw)
    if data_type == "integer":
        return to_integer(raw)
    if data_type == "boolean":
        return to_boolean(raw, boolean_true, boolean_false)
    if data_type == "zip":
        return to_zip(raw)
    if data_type == "status":
        return to_status(raw, status_map or {})
    raise ValueError(f"unknown data type {data_type!r}")


# ---- repairs --------------------------------------------------------------

def is_us_date(raw: Column) -> Column:
    """The untrimmed text is 1-2 digits, '/', 1-2 digits, '/', 4 digits."""
    return F.coalesce(raw.rlike(US_DATE_PATTERN), F.lit(False))


def is_true_false_word(raw: Column) -> Column:
    return F.coalesce(upper_case(F.trim(raw)).isin("TRUE", "FALSE"), F.lit(False))


def is_short_zip(raw: Column) -> Column:
    return F.coalesce(F.trim(raw).rlike(SHORT_ZIP_PATTERN), F.lit(False))


def is_respelled(raw: Column, mapping: Mapping[str, str]) -> Column:
    if not mapping:
        return F.lit(False)
    return F.coalesce(F.trim(raw).isin(*mapping.keys()), F.lit(False))


def is_float_id(raw: Column) -> Column:
    return F.coalesce(F.trim(raw).endswith(".0"), F.lit(False))


PARSED_TYPES = ("date", "number", "integer", "boolean")
