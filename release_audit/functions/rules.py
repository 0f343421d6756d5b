"""Rule families: builders of Spark SQL predicates that are TRUE when a row fails.

A contract may write any predicate by hand; these builders cover the usual
checks and quote identifiers and values safely. A NULL predicate passes.
"""

from __future__ import annotations

from collections.abc import Sequence


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _values(values: Sequence) -> str:
    if not values:
        raise ValueError("a value list must not be empty")
    return ", ".join(literal(v) for v in values)


def check_not_null(*columns: str) -> str:
    """Fails when any listed column is NULL."""
    return " OR ".join(f"{ident(c)} IS NULL" for c in columns)


def check_required_when(column: str, condition: str) -> str:
    """Fails when the column is NULL while a condition holds."""
    return f"{ident(column)} IS NULL AND ({condition})"


def check_allowed(column: str, values: Sequence, null_fails: bool = False) -> str:
    """Fails when the value is outside a list; NULL fails only when asked."""
    test = f"{ident(column)} NOT IN ({_values(values)})"
    return f"{ident(column)} IS NULL OR {test}" if null_fails else test


def check_pattern(column: str, regex: str, null_fails: bool = False) -> str:
    """Fails when the value does not match a Java regular expression."""
    test = f"NOT ({ident(column)} RLIKE {literal(regex)})"
    return f"{ident(column)} IS NULL OR {test}" if null_fails else test


def check_range(column: str, low=None, high=None, *, inside: bool = False,
                low_closed: bool = True, high_closed: bool = True, null_fails: bool = False) -> str:
    """Fails outside [low, high] (or inside it, for a suspect range); either bound may be open or absent."""
    c = ident(column)
    parts = []
    if low is not None:
        parts.append(f"{c} {'>=' if low_closed else '>'} {literal(low)}")
    if high is not None:
        parts.append(f"{c} {'<=' if high_closed else '<'} {literal(high)}")
    if not parts:
        raise ValueError("a range needs a bound")
    within = " AND ".join(parts)
    test = f"({within})" if inside else f"NOT ({within})"
    return f"{c} IS NULL OR {test}" if null_fails else test


def check_ordered(first: str, second: str) -> str:
    """Fails when ``first`` exceeds ``second`` (two amounts or two dates)."""
    return f"{ident(first)} > {ident(second)}"


def check_fiscal_year(fiscal_year: str, date: str, start_month: int = 10) -> str:
    """Fails when the stated fiscal year differs from the one the date implies."""
    d = ident(date)
    return (f"{ident(fiscal_year)} <> year({d}) + "
            f"CASE WHEN month({d}) >= {int(start_month)} THEN 1 ELSE 0 END")


def check_iff(condition_a: str, condition_b: str) -> str:
    """Fails when exactly one of two conditions holds."""
    return f"({condition_a}) <> ({condition_b})"


def check_forbidden(condition_a: str, condition_b: str) -> str:
    """Fails when two conditions hold together."""
    return f"({condition_a}) AND ({condition_b})"


def check_special_codes(column: str, codes: Sequence[str] = (), prefixes: Sequence[str] = ()) -> str:
    """Fails when the upper-cased value is a listed code or starts with a listed prefix."""
    up = f"upper({ident(column)})"
    parts = []
    if codes:
        parts.append(f"{up} IN ({_values([c.upper() for c in codes])})")
    for p in prefixes:
        parts.append(f"startswith({up}, {literal(p.upper())})")
    if not parts:
        raise ValueError("give codes or prefixes")
    return " OR ".join(parts)


def check_unique_key() -> str:
    """Fails on every row whose snapshot key is shared, the first copy included."""
    return "key_count > 1"
