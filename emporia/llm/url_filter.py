"""URL filter: host and path rules first, then the ratio of two character language models.

URLs that a rule decides are the labelled sample.  From all of them, one variable-order
Markov model is counted for accepted and one for rejected URLs: the chance of a character
after up to ``ORDER`` earlier ones, each order smoothed with the next shorter one.  A URL
that no rule fits is judged by the mean log-likelihood difference per character against a
threshold calibrated on labelled URLs that the counts left out.

A null URL, or one without ``://``, has an empty host and path.  Repeated URLs are scored
once and count once.  Without labelled URLs of both kinds everything undecided is allowed.
All steps are built-in expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.tables import lookup_side, stage, unused

ORDER = 4
HELD_OUT = 5  # one labelled URL in so many calibrates the threshold
BINS = 0.02


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and raw path of a URL."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest fitting rule, or null.

    A rule is a verdict and ``host/path``; it fits the host and its subdomains where the
    URL's path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(urls: DataFrame) -> DataFrame:
    """One row per character of each URL with the ``ORDER`` characters before it."""
    padded = F.concat(F.lit("\n" * ORDER), F.col("url"))
    return urls.withColumn("gram", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("url")), lambda i: F.substring(padded, i, ORDER + 1)))).where("url != ''")


def _gram_ratios(counts: DataFrame) -> DataFrame:
    """Log ratio (accepted over rejected) of each counted gram's last character.

    Starts from single characters and interpolates each longer context with the shorter
    one by the number of different characters seen after it.
    """
    sides = ("allow", "block")
    level = counts.groupBy(F.substring("gram", ORDER + 1, 1).alias("key")).agg(*[F.sum(s).alias(s) for s in sides])
    total = level.agg(*[F.sum(s).alias("all_" + s) for s in sides], F.count("*").alias("signs"))
    known = level.join(F.broadcast(total), F.lit(True)).select("key", *[
        ((F.col(s) + 0.5) / (F.col("all_" + s) + 0.5 * (F.col("signs") + 1))).alias("p_" + s) for s in sides])
    for n in range(1, ORDER + 1):
        level = counts.groupBy(F.substring("gram", ORDER + 1 - n, n + 1).alias("key")).agg(*[F.sum(s).alias(s) for s in sides])
        context = level.groupBy(F.substring("key", 1, n).alias("context")).agg(
            *[F.sum(s).alias("n_" + s) for s in sides], *[F.count(F.when(F.col(s) > 0, 1)).alias("k_" + s) for s in sides])
        known = (level.withColumn("context", F.substring("key", 1, n)).join(context, "context")
                 .join(known.withColumnRenamed("key", "shorter"), F.substring("key", 2, n) == F.col("shorter"))
                 .select("key", *[F.when(F.col("n_" + s) == 0, F.col("p_" + s)).otherwise(
                     (F.col(s) + F.col("k_" + s) * F.col("p_" + s)) / (F.col("n_" + s) + F.col("k_" + s))).alias("p_" + s) for s in sides]))
    return known.select(F.col("key").alias("gram"), F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))


def train_gram_ratios(labelled: DataFrame, scored: DataFrame) -> DataFrame:
    """Ratios of every gram in ``scored`` URLs, counted over all ``labelled`` (url, verdict) rows.

    Grams that occur only in URLs to be scored enter with no counts, so smoothing alone
    decides them.
    """
    counted = _grams(labelled).groupBy("gram").agg(*[F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in ("allow", "block")])
    asked = _grams(scored).select("gram").distinct().select("gram", F.lit(0).alias("allow"), F.lit(0).alias("block"))
    return _gram_ratios(counted.unionByName(asked).groupBy("gram").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")))


def score_urls(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """Mean log-likelihood difference per character of distinct URLs; above 0 leans to accept."""
    parts = _grams(urls).join(ratios, "gram")
    return parts.groupBy(*urls.columns).agg(F.avg("ratio").alias("score"))


def calibrate(scored: DataFrame) -> float | None:
    """The threshold with the highest balanced accuracy on scored labelled URLs."""
    bins = scored.groupBy(F.floor(F.col("score") / BINS).alias("bin")).agg(
        *[F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in ("allow", "block")]).orderBy("bin").collect()
    allow, block = sum(r["allow"] for r in bins), sum(r["block"] for r in bins)
    if not allow or not block:
        return None
    below_allow = below_block = 0
    best, ends, last = -1.0, [], bins[0]["bin"] - 1
    for r in bins:
        value = below_block / block - below_allow / allow
        if value > best + 1e-12:
            best, ends = value, [last + 1, r["bin"]]  # the middle of a gap between bins
        elif ends and value == best:
            ends[1] = r["bin"]
        last = r["bin"]
        below_allow, below_block = below_allow + r["allow"], below_block + r["block"]
    return sum(ends) / 2 * BINS


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url", into: str = "judged") -> DataFrame:
    """``pages`` with a struct column: host, path, rule, verdict and the model's score."""
    urls = pages.select(F.coalesce(F.col(url), F.lit("")).alias("url")).distinct()
    host, path = host_and_path(F.col("url"))
    known = stage(urls.withColumn("fit", longest_rule(host, path, rules)).select(
        "url", "fit.verdict", (F.pmod(F.crc32("url"), F.lit(HELD_OUT)) == 0).alias("held")), "url_filter")
    labelled = known.where("verdict is not null")
    asked = known.where("verdict is null or held")
    ratios = stage(train_gram_ratios(labelled.where("not held"), asked), "url_filter")
    scored = stage(score_urls(asked, lookup_side(ratios, ratios.count())), "url_filter")
    threshold = calibrate(scored.where("verdict is not null"))
    key, score = unused(pages, "asked_url"), unused(pages, "url_score")
    decided = scored.where("verdict is null").select(F.col("url").alias(key), F.col("score").alias(score))
    host, path = host_and_path(F.col(url))
    fit = longest_rule(host, path, rules)
    by_model = F.when(F.col(score) < threshold, "block") if threshold is not None else F.lit(None)
    return (pages.join(decided, F.col(url) == F.col(key), "left")
            .withColumn(into, F.struct(host.alias("host"), path.alias("path"), fit["rule"].alias("rule"),
                                       F.coalesce(fit["verdict"], by_model, F.lit("allow")).alias("verdict"), F.col(score).alias("score")))
            .drop(key, score))
