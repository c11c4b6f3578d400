"""Judging web addresses by stated rules, and by rules mined from labelled addresses.

Spark's FP-growth finds combinations of address tokens (parts of the host,
folders, parameter names) that go with a label.  Rules that are frequent and
reliable enough are posted in an inverted index under their rarest token; an
address is compared with the rules it meets there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.storage import Scratch
from refinery.sources.tables import read_parquet, table_path

ALLOW, BLOCK = "allow", "block"
#: Share of the labelled addresses that a mined rule must fit, and of those, the share with its label.
MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.9
#: Labelled addresses that a mined rule must fit at least, however few there are.
LEAST_EXAMPLES = 30


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, lower-cased in A-Z."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def stated_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``(verdict, host/path)`` rules that fits, as ``struct(rule, verdict)``, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, folder = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + folder)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """Distinct host parts, folders and parameter names; a part with digits stands for all such."""
    parts = F.transform(F.split(host_of(url), r"\."), lambda p: F.concat(F.lit("host:"), p))
    folders = F.transform(
        F.split(path_of(url), "/"), lambda p: F.concat(F.lit("path:"), F.regexp_replace(p, r"[0-9]+", "0"))
    )
    names = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)="), 1), lambda p: F.concat(F.lit("name:"), p))
    tokens = F.array_distinct(F.concat(parts, folders, names))
    return F.coalesce(F.filter(tokens, lambda t: ~t.isin("host:", "path:")), F.array().cast("array<string>"))


def _told_apart(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Rows with one token, the least, for all tokens that are in exactly the same rows.

    Rules that differ only in such tokens fit the same examples, and their
    number doubles with each of them.
    """
    rows = scratch.keep(rows.withColumn("row", F.expr("uuid()")))
    posted = rows.select("row", F.explode("tokens").alias("token"))
    places = posted.groupBy("token").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("row")).alias("a"), F.bit_xor(F.xxhash64("row", F.lit(1))).alias("b")
    )
    least = places.groupBy("n", "a", "b").agg(F.min("token").alias("token"))
    kept = posted.join(least.select("token"), "token", "left_semi").groupBy("row").agg(F.collect_list("token").alias("kept"))
    none = F.array().cast("array<string>")
    return rows.join(kept, "row", "left").select(F.coalesce("kept", none).alias("tokens"), "verdict")


def mine_rules(labelled: DataFrame, scratch: Scratch) -> DataFrame:
    """``(tokens, verdict, confidence)`` of the reliable rules in rows of ``(tokens, verdict)``."""
    label = F.concat(F.lit("label:"), "verdict")
    examples = _told_apart(labelled.where("verdict is not null"), scratch)
    baskets = scratch.keep(examples.select(F.array_append("tokens", label).alias("items")))
    support = min(1.0, max(MIN_SUPPORT, LEAST_EXAMPLES / max(1, baskets.count())))
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=MIN_CONFIDENCE).fit(baskets)
    rules = found.associationRules.where(F.col("consequent")[0].startswith("label:"))
    return rules.select(
        F.col("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 7, 99).alias("verdict"), "confidence"
    )


def mined_verdicts(addresses: DataFrame, rules: DataFrame, scratch: Scratch) -> DataFrame:
    """``(tokens, verdict)`` for the distinct ``tokens`` of addresses that some mined rule fits.

    The most reliable rule decides, then the one with more tokens.
    """
    baskets = scratch.keep(addresses.select("tokens").distinct().withColumn("basket", F.xxhash64("tokens")))
    posted = baskets.select("basket", "tokens", F.explode("tokens").alias("token"))
    common = posted.groupBy("token").agg(F.count("*").alias("times"))
    rules = scratch.keep(rules.withColumn("rule", F.xxhash64("tokens", "verdict")))
    rarest = (
        rules.select("rule", F.explode("tokens").alias("token")).join(common, "token")
        .groupBy("rule").agg(F.min(F.struct("times", "token")).alias("least"))
    )
    index = rules.join(rarest, "rule").select(
        F.col("least.token").alias("token"), F.col("tokens").alias("wanted"), "verdict", "confidence"
    )
    order = F.struct("confidence", F.size("wanted"), F.array_sort("wanted"), "verdict")
    return (
        posted.join(index, "token")
        .where(F.size(F.array_except("wanted", "tokens")) == 0)
        .groupBy("basket")
        .agg(F.max_by("verdict", order).alias("verdict"))
        .join(baskets, "basket")
        .select("tokens", "verdict")
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    labelled: DataFrame | None = None,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """``(id_col, host, path, rule, verdict)`` for each row.

    A stated rule decides where one fits.  Elsewhere rules mined from
    ``labelled`` rows of ``(url, verdict)`` and from the stated rules' own
    decisions do, and ``default`` where none fits.  A null address, or one
    without ``://``, has an empty host and path and gets the default.
    """
    scratch = Scratch(pages.sparkSession, "url-filter")
    url = F.col(url_col)
    rows = scratch.keep(
        pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"), url_tokens(url).alias("tokens"))
        .withColumn("stated", stated_rule(F.col("host"), F.col("path"), rules))
    )
    examples = rows.where("stated is not null").select("tokens", "stated.verdict")
    if labelled is not None:
        known = labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), url_tokens(F.col("url")).alias("tokens"), "verdict")
        unstated = known.where(stated_rule(F.col("host"), F.col("path"), rules).isNull())
        examples = examples.unionByName(unstated.select("tokens", "verdict"))
    mined = mined_verdicts(rows.where("stated is null"), mine_rules(examples, scratch), scratch)
    mined = mined.select(F.xxhash64("tokens").alias("key"), F.col("verdict").alias("mined"))
    return rows.withColumn("key", F.xxhash64("tokens")).join(mined, "key", "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("stated.rule").alias("rule"),
        F.coalesce("stated.verdict", "mined", F.lit(default)).alias("verdict"),
    )


#: Which parts of the web the corpus takes by decision of its editors.
EDITORIAL_RULES = [
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed.

    Labels are those of the document whose number ends the address: toxic or
    low-quality ones speak for blocking.
    """
    pages = read_parquet(spark, table_path(tables_dir, "pages"))
    number = F.regexp_extract(path_of(F.col("url")), r"/([0-9]{1,18})(\.html|/)?$", 1)
    verdict = F.when((F.col("toxic") == 1) | (F.col("quality") == 0), BLOCK).otherwise(ALLOW)
    labels = read_parquet(spark, table_path(tables_dir, "labels")).select("doc_id", verdict.alias("verdict"))
    labelled = pages.select("url", number.try_cast("bigint").alias("doc_id"))
    return judge_urls(pages, EDITORIAL_RULES, labelled.join(labels, "doc_id").select("url", "verdict"))
