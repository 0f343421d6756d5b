"""Quality rules over documents, kept as a ledger of failure bits and measurements.

Every rule is evaluated once per document. The ledger stores which rules failed, as
bits of one integer, beside the figures they were judged on. A policy is a named set
of rules; applying another policy or asking what a rule contributes reads the ledger
and never touches the text again.

Everything is built from DataFrame expressions and needs no shuffle: a document is
measured where it is read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
WORDS_APART = "[ \\t\\n\\x0B\\f\\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Rules in bit order: name and the condition, over the measurements, under which a document fails.
#: Rules may be added at the end; the bit of an existing rule never changes.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 10"),
    ("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    ("many_symbols", "5 * n_symbols > n_words"),
    ("shouting", "2 * n_exclaims > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("very_long_words", "word_chars > 40 * n_words"),
)

#: Policies by version: the rules that reject a document.
POLICIES: Mapping[str, Sequence[str]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(name for name, _ in RULES),
}


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n_words, word_chars, n_symbols, n_exclaims, n_lines, n_dup_lines, n_repeat_words``.

    A null text has no words and measures 0 throughout. ``n_lines`` counts lines that hold
    a word and ``n_dup_lines`` those equal to an earlier one. ``n_repeat_words`` counts words
    inside five-word windows that the text holds more than once, the first one included.
    """
    names = docs.columns
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACES))
    without = lambda chars: F.length(reduce(lambda x, c: F.replace(x, F.lit(c), F.lit("")), chars, body)).cast("bigint")
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    own = {"w": "_quality_words", "l": "_quality_lines", "h": "_quality_windows", "s": "_quality_sorted", "p": "_quality_places"}
    # Each step reads the arrays of the step before several times, so the optimizer keeps them as columns.
    step = docs.select("*", F.when(trimmed == "", F.array().cast("array<string>"))
                       .otherwise(F.split(trimmed, WORDS_APART)).alias(own["w"]), lines.alias(own["l"]))
    step = step.select(*map(_named, names), F.size(own["w"]).cast("bigint").alias("n_words"),
                       without(SPACES).alias("word_chars"), (F.length(body) - without(SYMBOLS)).alias("n_symbols"),
                       (F.length(body) - without("!")).alias("n_exclaims"),
                       F.size(own["l"]).cast("bigint").alias("n_lines"),
                       (F.size(own["l"]) - F.size(F.array_distinct(own["l"]))).cast("bigint").alias("n_dup_lines"),
                       F.transform(own["w"], lambda w: F.xxhash64(w)).alias(own["w"]))
    figures = ["n_words", "word_chars", "n_symbols", "n_exclaims", "n_lines", "n_dup_lines"]
    hashes = ", ".join(f"{own['w']}[i + {k}]" for k in range(WINDOW))
    step = step.select(*map(_named, names), *figures, F.expr(
        f"CASE WHEN n_words < {WINDOW + 1} THEN CAST(array() AS array<bigint>) "
        f"ELSE transform(sequence(0, CAST(n_words AS int) - {WINDOW}), i -> xxhash64({hashes})) END").alias(own["h"]))
    # Most texts repeat no window; only those that do sort theirs to find where.
    step = step.select(*map(_named, names), *figures, F.expr(
        f"CASE WHEN size(array_distinct({own['h']})) < size({own['h']}) "
        f"THEN sort_array(transform({own['h']}, (h, i) -> struct(h, i))) END").alias(own["s"]))
    s = own["s"]
    step = step.select(*map(_named, names), *figures, F.expr(
        f"CASE WHEN {s} IS NOT NULL THEN sort_array(filter(transform(sequence(0, size({s}) - 1), k -> "
        f"CASE WHEN get({s}, k - 1).h = {s}[k].h OR get({s}, k + 1).h = {s}[k].h THEN {s}[k].i END), "
        f"x -> x IS NOT NULL)) END").alias(own["p"]))
    p = own["p"]
    return step.select(*map(_named, names), *figures, F.expr(
        f"CASE WHEN {p} IS NULL THEN 0L ELSE aggregate(sequence(0, size({p}) - 1), 0L, (n, k) -> "
        f"n + least({WINDOW}, coalesce(get({p}, k + 1) - {p}[k], {WINDOW}))) END").alias("n_repeat_words"))


def _named(name: str) -> Column:
    return F.col(f"`{name}`")


def ledger(docs: DataFrame, text: str = "text", rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """The documents with their measurements and ``failures``: bit k is set if rule k failed.

    Columns of ``docs`` named like a measurement are replaced by it.
    """
    clash = {"n_words", "word_chars", "n_symbols", "n_exclaims", "n_lines", "n_dup_lines", "n_repeat_words", "failures"}
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)).cast("bigint")
            for k, (_, condition) in enumerate(rules)]
    # A filter on plain failure bits would be pushed below the measurements and take them all
    # again inside its condition; past a column that depends on the row's place it is not.
    here = F.monotonically_increasing_id() >= 0
    return measure(docs.drop(*(clash - {text})), text).withColumn(
        "failures", F.when(here, reduce(lambda a, b: a.bitwiseOR(b), bits)))


def policy_mask(policy: Sequence[str], rules: Sequence[tuple[str, str]] = RULES) -> int:
    """The bits of the rules that a policy names; an unknown rule is an error."""
    bit = {name: 1 << k for k, (name, _) in enumerate(rules)}
    return sum(bit[name] for name in set(policy))


def fails(policy: Sequence[str], rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """Whether a row of the ledger fails any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy, rules))) != 0


def ablation(entries: DataFrame, policy: Sequence[str], rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """What each rule of a policy contributes: ``rule, n_failed, n_only``.

    ``n_only`` documents are rejected by this rule alone and would stay if it were dropped.
    The ledger is first counted by failure bits, so the rest works on a few combinations.
    """
    mask = policy_mask(policy, rules)
    combinations = (entries.select(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits"))
                    .groupBy("bits").agg(F.count(F.lit(1)).alias("n")))
    chosen = [(k, name) for k, (name, _) in enumerate(rules) if name in set(policy)]
    if not chosen:
        return combinations.select(F.lit("").alias("rule"), "n", "n").toDF("rule", "n_failed", "n_only").limit(0)
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << k).cast("bigint").alias("bit"))
                               for k, name in chosen])).alias("r")
    counted = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias
    return (combinations.select("bits", "n", each).groupBy("r.rule")
            .agg(counted(F.col("bits").bitwiseAND(F.col("r.bit")) != 0)("n_failed"),
                 counted(F.col("bits") == F.col("r.bit"))("n_only")))


def quality_filter(docs: DataFrame, policy: Sequence[str] = POLICIES["v1"]) -> DataFrame:
    """The documents that pass a policy, with their own columns only."""
    names = docs.columns
    # The ledger works on the text alone; the other columns travel in one struct and cannot clash.
    packed = docs.select(F.struct(*map(_named, names)).alias("row"), F.col("text"))
    return ledger(packed).filter(~fails(policy)).select(*[F.col("row").getField(n).alias(n) for n in names])


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Every document with its measurements, the base verdict and that of the current policy."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    base = fails(POLICIES["base"])
    return ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~fails(POLICIES["v1"])).alias("kept"), "n_exclaims", "n_lines", "failures")
