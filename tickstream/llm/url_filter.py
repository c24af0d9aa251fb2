"""Allow or block URLs by rules, and by a learned classifier where no rule fits.

The URLs that rules decide are the labels: gradient-boosted trees learn from them how wanted and
unwanted addresses are built, from lexical features alone (length, depth, digits, entropy,
parameters, and how often URLs with the same host suffix are blocked), and judge the rest.
Rules, features and prediction are column expressions and Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.frames import written
from tickstream.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
MAX_LABELLED = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next slash, question mark or hash, in
    lower case; empty for a null URL or one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _count(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character)))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numeric features of the URL's text; an empty or null URL has zeros."""
    text = F.coalesce(url, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))

    def term(total: Column, character: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, character, F.lit("")))) / length
        return total - share * F.log2(share)

    return {
        "url_length": F.length(text),
        "host_length": F.length(host),
        "depth": _count(path, "/"),
        "host_labels": _count(host, "."),
        "hyphens": _count(host, "-"),
        "digit_ratio": F.length(F.regexp_replace(text, "[^0-9]", "")) / length,
        "entropy": F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, c: F.when(c == "", total).otherwise(term(total, c))),
        "parameters": _count(text, "="),
    }


def judge_urls(
    pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", rules: tuple[Rule, ...] = RULES, max_labelled: int = MAX_LABELLED, seed: int = 5
) -> DataFrame:
    """(id, host, path, rule, verdict) for every row. The longest fitting rule decides; where none
    fits, ``rule`` is null and the classifier decides.

    The classifier is fitted on at most ``max_labelled`` URLs with a rule, chosen by a hash. If
    these have one verdict only, the rest get it too; if there are none, the rest are allowed.
    """
    host, path = F.col("host"), F.col("path")
    urls = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"), F.col(url_col).alias("url"))
    ordered = sorted(rules, key=lambda rule: -len(rule.text))
    urls = urls.withColumn("rule", F.coalesce(F.lit(None).cast("string"), *(F.when(r.fits(host, path), r.text) for r in ordered)))
    decided = F.coalesce(F.lit(None).cast("string"), *(F.when(F.col("rule") == r.text, r.verdict) for r in ordered))
    # Training passes over the URLs several times, so they are kept apart from the rest of the pages.
    urls = written(urls.withColumn("decided", decided).withColumn("suffix", F.substring_index("host", ".", -1)), "urls")

    labelled = urls.where("decided is not null")
    suffixes = labelled.groupBy("suffix").agg(
        F.count("*").alias("suffix_urls"), ((F.count_if(F.col("decided") == BLOCK) + 1) / (F.count("*") + 2)).alias("suffix_blocked")
    )
    features = lexical_features(F.col("url"), host, path)
    known = urls.join(suffixes.withColumnRenamed("suffix", "known_suffix"), F.col("suffix") == F.col("known_suffix"), "left")
    rows = known.select(
        id_col, "host", "path", "rule", "decided", "url",
        *(value.cast("double").alias(name) for name, value in features.items()),
        F.log1p(F.coalesce("suffix_urls", F.lit(0))).alias("suffix_seen"),
        F.coalesce("suffix_blocked", F.lit(0.5)).alias("suffix_blocked"),
    )
    verdicts = [r[0] for r in labelled.select("decided").distinct().collect()]
    if len(verdicts) < 2:
        other = F.lit(verdicts[0] if verdicts else ALLOW)
        return rows.select(id_col, "host", "path", "rule", F.coalesce("decided", other).alias("verdict"))
    sample = rows.where("decided is not null").orderBy(F.xxhash64("url")).limit(max_labelled)
    sample = written(sample.withColumn("label", (F.col("decided") == BLOCK).cast("double")), "labelled-urls")
    vectors = VectorAssembler(inputCols=[*features, "suffix_seen", "suffix_blocked"], outputCol="features")
    trees = GBTClassifier(maxIter=15, maxDepth=4, maxBins=32, seed=seed).fit(vectors.transform(sample).select("features", "label"))
    judged = trees.transform(vectors.transform(rows))
    return judged.select(id_col, "host", "path", "rule", F.coalesce("decided", F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return judge_urls(read_table(spark, tables, "pages").select("page_id", "url"))
