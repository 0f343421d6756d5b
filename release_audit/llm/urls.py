"""URL filter: rules for hosts and paths, and a classifier for what no rule decides.

The classifier is a logistic regression on hashed character n-grams of host and path. It is
trained on a small table of labelled URLs when the filter is set up: made-up hosts on some
hundred topics, and a bounded sample of the crawl's own URLs labelled by those topics, which
shows the classifier what ordinary hosts look like there. Everything runs on DataFrame
functions inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from release_audit.session import new_run_dir, stage

GRAMS = (3, 4, 5)
BUCKETS = 1 << 14
#: URLs of the crawl that the classifier is trained on at most.
SAMPLE = 4000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: What unwanted and ordinary sites are about, and words that such hosts join to it.
UNWANTED = """viagra cialis pills pharmacy meds steroids diet casino slots poker roulette jackpot gambling bets betting lottery bingo porn sex xxx nude
 cams escorts adult hookup payday loans cash forex crypto bitcoin bonus prize giveaway replica rolex handbags sneakers outlet coupons torrents warez
 keygen cracks spam backlinks seo traffic clicks ads adserver popup banners track tracker pixel phishing malware""".split()
ORDINARY = """library museum school university college news journal weather garden recipes cooking history science physics biology mathematics music
 orchestra theatre gallery hospital clinic dentist council parish tourism travel railway airport football cycling chess poetry novels books bakery
 archive architecture astronomy birds hiking photography painting languages law engineering software database charity church village harbour film radio
 magazine newspaper reading writing theology philosophy geography geology chemistry medicine nursing nature wildlife forest mountain lake island
 bridge market kitchen coffee tea wine restaurant hotel camping sailing swimming running tennis rugby dance ballet opera choir guitar piano
 student teacher academy research laboratory observatory festival parents children family health craft pottery sewing woodwork
 gardening allotment farmers energy climate water transport bus postal police fire rescue veterans heritage castle""".split()
UNWANTED_WITH = "cheap free best online buy win hot fast easy instant vip deals farm 24 4u 365 tube king".split()
ORDINARY_WITH = "city town local national river north royal open daily my online free society club notes review institute association".split()
#: Rules of the audited crawl: host and path, and the verdict.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))


def with_parts(urls: DataFrame) -> DataFrame:
    """Adds ``host``, A-Z lower-cased, and ``path``; both are empty for a null url or one without ``://``."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.col("url").substr(at + 3, F.length("url"))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return urls.withColumns({"host": F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), CAPITALS, SMALL),
                             "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``url, label, topic`` (1: unwanted): each topic above in hosts and paths of the forms that crawls meet.

    There are about twice as many ordinary topics, so unwanted ones appear twice in each form.
    """
    forms = ("http://{w}-{t}.example.org/en/{n}", "https://www.{t}{w}.example.net/de/{n}/", "https://m.{w}{t}.example.org/fr/{n}.html",
             "http://blog.{t}-{w}.example.net/en/{n}", "http://{t}.example.org/{w}/{n}", "https://www.{w}-{t}.example.net/")
    rows = [(form.format(t=topic, w=words[(5 * k + 7 * n) % len(words)], n=37 * k + n), label, topic)
            for label, topics, words, times in ((1.0, UNWANTED, UNWANTED_WITH, 2), (0.0, ORDINARY, ORDINARY_WITH, 1))
            for k, topic in enumerate(topics) for n, form in enumerate(forms * times)]
    return spark.createDataFrame(rows, "url string, label double, topic string")


def label_sample(urls: DataFrame, most: int = SAMPLE) -> DataFrame:
    """``url, label`` of at most ``most`` URLs, chosen by hash; 1 if a part of the host is an unwanted topic."""
    chosen = urls.select("url").filter("url IS NOT NULL").orderBy(F.xxhash64("url"), "url").limit(most)
    parts = F.split("host", "[.-]")
    return with_parts(chosen).select("url", F.arrays_overlap(parts, F.array(*map(F.lit, UNWANTED))).cast("double").alias("label"))


def _grams() -> Column:
    """Character n-grams of host and path, marked by where they are from."""
    def of(part: str, mark: str) -> list[str]:
        return [f"transform(sequence(1, greatest(length({part}) - {n - 3}, 1)), i -> concat('{mark}', substring(concat('^', {part}, '$'), i, {n})))"
                for n in GRAMS]

    return F.expr(f"concat({', '.join(of('host', 'h:') + of('path', 'p:'))})")


def train(labelled: DataFrame, penalty: float = 0.01) -> PipelineModel:
    """Fits the classifier to ``url, label`` rows; they should be few, as they are read again in every step."""
    rows = with_parts(labelled).withColumn("grams", _grams())
    return Pipeline(stages=[HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True),
                            LogisticRegression(regParam=penalty, maxIter=50)]).fit(rows)


def rule_of(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null. A rule's host stands for all its subdomains."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit("/" + path))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge(urls: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Adds ``host, path, rule, verdict`` to ``url`` rows: the longest fitting rule decides, else the classifier.

    Columns of these names are replaced; all others stay as they are.
    """
    own = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    # The classifier works on the url alone; the row travels in one struct, where no name can clash.
    rows = with_parts(urls.select("url", F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"))).withColumns({"rule": rule_of(rules), "grams": _grams()})
    verdict = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    for rule, says in rules:
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    return model.transform(rows).select(*[F.col("row").getField(c).alias(c) for c in own], "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark, sf_dir: str) -> DataFrame:
    """Every page with the host and path of its url, the rule that fits it and the verdict."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    # Every step of the training reads the sample, but none the crawl.
    labelled = stage(labelled_urls(spark).drop("topic").union(label_sample(pages)), f"{new_run_dir(spark, 'urls')}/labelled")
    return judge(pages, train(labelled)).drop("url")
