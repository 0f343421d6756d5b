"""Audits how far the sources of a language differ in the words they use.

Copies of a text say the same thing again and again, so texts that are equal within a language
are collapsed first: each distinct text is read once and counts as often as every source holds
it. Terms that too few documents of the language hold are left out. What remains are the
counts per source and term, and only those that are not zero are ever stored or joined: what a
source lacks is the same figure for every term, so it is added in closed form.

Shares are whole numbers (parts of 10**9, with one added to every count), and two shares p and q
differ by (p - q)**2 / (p + q), rounded down. Sums are therefore exact and do not depend on how
the work is split.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from release_audit.session import new_run_dir, stage

#: Runs of letters: anything but ASCII signs that are not letters.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Documents of a language that must hold a term.
LEAST_DOCUMENTS = 10
#: Terms reported per source.
TOP_TERMS = 10
#: Entries that a task gathers before it hands them on.
GATHERED = 1_000_000


def collapsed_texts(docs: DataFrame) -> DataFrame:
    """``lang, text, sources``: every distinct text of a language once, with the number of copies per source.

    Copies meet by their digest. Both sides are combined where they are read, so a text that
    fills a third of the table leaves each task as one row.
    """
    keyed = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = (keyed.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("copies"))
              .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("sources")))
    return keyed.groupBy("lang", "digest").agg(F.first("text").alias("text")).join(copies, ["lang", "digest"]).drop("digest")


def count_terms(texts: DataFrame) -> DataFrame:
    """``lang, term, source, documents, n``: partial counts, to be summed up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Texts with as many copies in a source are counted together: documents and occurrences of every term.
        found: dict[tuple[str, str, int], tuple[Counter[str], Counter[str]]] = defaultdict(lambda: (Counter(), Counter()))
        gathered = 0

        def handed_on() -> Iterator[pa.RecordBatch]:
            parts = [pa.record_batch([pa.repeat(pa.scalar(lang, pa.string()), len(documents)), pa.array(list(documents), pa.string()),
                                      pa.repeat(pa.scalar(source, pa.string()), len(documents)),
                                      pc.multiply(pa.array(list(documents.values()), pa.int64()), copies),
                                      pc.multiply(pa.array([n[term] for term in documents], pa.int64()), copies)],
                                     ["lang", "term", "source", "documents", "n"]) for (lang, source, copies), (documents, n) in found.items()]
            found.clear()
            return iter(pa.Table.from_batches(parts).combine_chunks().to_batches())

        for batch in batches:
            for lang, text, sources in zip(batch.column("lang"), pc.ascii_lower(batch.column("text")), batch.column("sources")):
                terms = TERM.findall(text.as_py())
                if not terms:
                    continue
                lang, distinct = lang.as_py(), set(terms)
                for x in sources.as_py():
                    documents, n = found[lang, x["source"], x["copies"]]
                    before = len(documents)
                    documents.update(distinct)
                    n.update(terms)
                    gathered += len(documents) - before
                if gathered > GATHERED:
                    yield from handed_on()
                    gathered = 0
        if found:
            yield from handed_on()

    return texts.select("lang", "text", "sources").mapInArrow(run, "lang string, term string, source string, documents bigint, n bigint")


def kept_terms(counts: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, term, source, n`` of all terms that at least ``least`` documents of the language hold."""
    per_source = (counts.repartition("lang", "term").groupBy("lang", "term", "source")
                  .agg(F.sum("documents").alias("documents"), F.sum("n").alias("n")))
    return (per_source.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("sources"))
            .filter(F.col("documents") >= least).select("lang", "term", F.inline("sources")))


def share(n: Column | str, total: str = "total", terms: str = "terms") -> Column:
    """The share of a term in parts of 10**9, each count raised by 2 halves: whole and never 0."""
    return F.expr(f"1 + (CAST({n} + 2 AS decimal(19, 0)) * 1000000000) div ({total} + 2 * {terms})")


def gap(p: str, q: str) -> str:
    """SQL for how far two shares are apart."""
    return f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})"


def pair_gaps(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every ordered pair of sources of a language: the gaps of all kept terms summed up.

    ``terms`` has the shares ``p`` that are not those of a missing term; ``groups`` has ``terms``
    and the share ``p0`` of a missing term for each source. With all terms missing on both
    sides the sum is known; each side's own terms correct it, counted by equal shares, and so do
    the terms that both sides hold.
    """
    one = groups.select("lang", F.col("source").alias("a"), F.col("p0").alias("a0"), "terms")
    other = groups.select("lang", F.col("source").alias("b"), F.col("p0").alias("b0"))
    pairs = one.join(other, "lang").filter("a <> b")
    alone = (terms.groupBy("lang", F.col("source").alias("a"), "p").agg(F.count(F.lit(1)).alias("times"))
             .join(pairs, ["lang", "a"])
             .groupBy("lang", "a", "b").agg(F.expr(f"sum(times * ({gap('p', 'b0')} - {gap('a0', 'b0')}))").alias("more")))
    x = terms.select("lang", "term", F.col("source").alias("a"), F.col("p").alias("pa"), F.col("p0").alias("a0"))
    y = terms.select("lang", "term", F.col("source").alias("b"), F.col("p").alias("pb"), F.col("p0").alias("b0"))
    shared = (x.join(y, ["lang", "term"]).filter("a < b").groupBy("lang", "a", "b")
              .agg(F.expr(f"sum({gap('pa', 'pb')} - {gap('pa', 'b0')} - {gap('a0', 'pb')} + {gap('a0', 'b0')})").alias("more")))
    turned = lambda df: df.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "more")
    none = pairs.select("lang", "a", "b", F.expr(f"CASE WHEN terms > 0 THEN terms * ({gap('a0', 'b0')}) ELSE 0 END").alias("more"))
    return (none.unionByName(alone).unionByName(turned(alone)).unionByName(shared).unionByName(turned(shared))
            .groupBy("lang", "a", "b").agg(F.sum("more").cast("bigint").alias("value"))
            .select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value"))


def telling_terms(terms: DataFrame) -> DataFrame:
    """``lang, source, item, value`` of the terms that a source uses more than its language does as a whole."""
    whole = terms.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    totals = whole.groupBy("lang").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("terms"))
    whole = whole.join(totals, "lang").select("lang", "term", share("n").alias("q"))
    return (terms.join(whole, ["lang", "term"]).filter("p > q")
            .select("lang", "source", F.col("term").alias("item"), F.expr(gap("p", "q")).alias("value")))


def source_gaps(docs: DataFrame, work_dir: str, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far each source is from the others, and the terms that tell it apart.

    Part ``pair`` ranks all other sources of the language, the furthest first; part ``term``
    the ``top`` terms. Equal values are ranked by item. A null text, lang or source is read as ''.
    A source without terms is compared like any other; without kept terms all values are 0.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stage(kept_terms(count_terms(collapsed_texts(docs)), least), f"{work_dir}/terms")
    kept = counts.select("lang", "term").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
              .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms")))
    groups = stage(groups.withColumn("p0", F.when(F.col("terms") > 0, share("0L")).otherwise(1)), f"{work_dir}/sources")
    terms = counts.join(groups, ["lang", "source"]).select("lang", "source", "term", "n", share("n").alias("p"), "p0")
    def ranked(part: str, found: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked("pair", pair_gaps(terms, groups)).union(ranked("term", telling_terms(terms)).filter(F.col("rank") <= top))


def source_divergence(spark, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that tell each source apart."""
    return source_gaps(spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "divergence"))
