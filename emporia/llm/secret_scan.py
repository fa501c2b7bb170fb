"""Secret scan: three written rules and a character Markov model, in built-in expressions.

The rules find assigned values, cloud access keys and long hexadecimal runs.  The model
finds what they miss: two first-order Markov chains over characters, one of random
strings and one of ordinary words and identifiers, are compared by the log-likelihood
ratio per character of every long token.

Spans count code points, end exclusive.  Null texts count as empty.  Rows are scanned
one by one, so repeated rows, long texts and other columns need no special care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Long tokens with a digit, which the model judges.
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "model")

LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
SIGNS = len(LETTERS) + 1  # and one for the start of a token
PART = 64


def once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` evaluated once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(items: Column, first: int, step) -> Column:
    """Each value that ``step(value, item)`` takes from ``first`` on, as an array of integers.

    A growing array is copied whenever it grows, so values are gathered in parts of
    ``PART``: time stays in proportion to the number of items.
    """
    parts = lambda x: F.transform(F.sequence(F.lit(0), F.floor(F.size(x) / PART).cast("int")), lambda k: F.slice(x, k * PART + 1, PART))
    last = lambda values: F.element_at(values, -1)
    whole = lambda x: F.aggregate(
        parts(x), F.struct(F.lit(first).alias("last"), F.array().cast("array<array<int>>").alias("done")),
        lambda d, part: once(
            F.aggregate(part, F.array(d["last"]), lambda values, item: F.concat(values, F.array(step(last(values), item).cast("int")))),
            lambda values: F.struct(last(values).alias("last"), F.concat(d["done"], F.array(F.slice(values, F.lit(2), F.size(values)))).alias("done"))),
        lambda d: F.flatten(d["done"]))
    return once(items, whole)


def _spans(text: Column, pattern: str, kind: str, there: Column, kept=None, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as (kind, start, end), none unless ``there``.

    ``kept`` judges each span with what its ``group`` matched.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    matches = F.zip_with(found, F.split(text, pattern, -1), lambda m, gap: F.struct(F.length(m).alias("size"), F.length(gap).alias("gap")))
    matches = F.filter(matches, lambda m: m["size"].isNotNull())  # the text after the last match is a gap, too

    def placed(m: Column) -> Column:
        ends = running(m, 0, lambda end, x: end + x["gap"] + x["size"])
        return F.zip_with(m, ends, lambda x, end: F.struct(F.lit(kind).alias("kind"), (end - x["size"]).alias("start"), end.alias("end")))

    spans = once(matches, placed)
    if kept is not None:
        pairs = F.zip_with(spans, F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda s, value: F.struct(s.alias("s"), value.alias("value")))
        spans = F.transform(F.filter(pairs, lambda x: kept(x["value"])), lambda x: x["s"])
    return F.when(there, spans).otherwise(F.array().cast(SPANS))


def apart(more: Column, rules: Column) -> Column:
    """The spans of ``more`` that overlap none of ``rules``, in one pass over both in order."""
    tagged = lambda spans, other: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(other).alias("other"), s["end"].alias("end"), s["kind"].alias("kind")))

    def judged(both: Column) -> Column:
        before = running(both, 0, lambda end, s: F.when(s["other"], end).otherwise(F.greatest(end, s["end"])))
        after = F.reverse(running(F.reverse(both), 2**31 - 1, lambda start, s: F.when(s["other"], start).otherwise(F.least(start, s["start"]))))
        free = F.zip_with(F.zip_with(both, before, lambda s, end: F.struct(s.alias("s"), (end <= s["start"]).alias("free"))), after,
                          lambda x, start: F.struct(x["s"].alias("s"), (x["free"] & x["s"]["other"] & (start >= x["s"]["end"])).alias("free")))
        return F.transform(F.filter(free, lambda x: x["free"]), lambda x: F.struct(x["s"]["kind"].alias("kind"), x["s"]["start"].alias("start"), x["s"]["end"].alias("end")))

    both = F.array_sort(F.concat(tagged(rules, False), tagged(more, True)))
    return F.when((F.size(more) == 0) | (F.size(rules) == 0), more).otherwise(once(both, judged))


SPANS = "array<struct<kind:string,start:int,end:int>>"


def present(text: Column) -> Column:
    """Which kinds a text can hold at all; most texts hold none and are read no further."""
    return F.struct(((text.contains("=") | text.contains(":")) & text.rlike(ASSIGN)).alias("assign"),
                    (text.contains("AKIA") & text.rlike(ACCESS)).alias("access"),
                    text.rlike(HEX).alias("hex"), text.rlike(TOKEN).alias("model"))


def rule_spans(text: Column, there: Column) -> Column:
    """Spans of the three written rules; ``there`` is what :func:`present` gave."""
    assign = _spans(text, ASSIGN, "assign", there["assign"], lambda value: F.length(value) >= 6, group=2)
    return F.concat(assign, _spans(text, ACCESS, "access", there["access"]), _spans(text, HEX, "hex", there["hex"]))


def in_order(spans: Column) -> Column:
    """Sorted by start, then by the order the kinds are listed in."""
    listed = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(listed, s["kind"]).alias("listed"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"], s["start"], s["end"]))


def training_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """Labelled tokens (token, secret) from all different texts, each read whole and once.

    Random strings are what the rules find, and digests of the rows written in hexadecimal
    and base 64; ordinary tokens are the words of the same texts, joined in pairs as
    identifiers join them.
    """
    rows = docs.select(F.col(text).alias("text")).where("text is not null").distinct()
    digest = F.sha2("text", 256)
    found = F.concat(F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)), F.regexp_extract_all("text", F.lit(ACCESS), F.lit(0)),
                     F.array(digest, F.upper(F.sha1("text")), F.base64(F.unhex(digest))))
    words = F.regexp_extract_all("text", F.lit("[A-Za-z]{2,}"), F.lit(0))
    joined = F.transform(words, lambda w, i: F.concat(w, F.element_at(F.array(F.lit("_"), F.lit("-"), F.lit("/"), F.lit("")), (i % 4 + 1).cast("int"))))
    ordinary = F.array(F.array_join(joined, ""), F.array_join(F.transform(words, F.initcap), ""))
    return rows.select(F.explode(found).alias("token"), F.lit(True).alias("secret")).unionAll(
        rows.select(F.explode(ordinary).alias("token"), F.lit(False).alias("secret")))


def train_ratios(tokens: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters, random over ordinary.

    The table has ``SIGNS`` squared entries whatever the number of tokens.  Counts are
    smoothed towards each chain's own character frequencies.
    """
    sign = F.expr(f"transform(filter(split(token, ''), c -> c != ''), c -> instr('{LETTERS}', c))")
    pairs = tokens.select("secret", sign.alias("s")).select("secret", F.explode(F.arrays_zip(
        F.concat(F.array(F.lit(0)), F.col("s")).alias("a"), F.col("s").alias("b"))).alias("p"))
    counts = pairs.where("p.b > 0").groupBy("secret", "p.a", "p.b").agg(F.count("*").alias("n")).collect()
    table = {(r["secret"], r["a"], r["b"]): r["n"] for r in counts}
    chance = {}
    for secret in (True, False):
        single = [1 + sum(table.get((secret, a, b), 0) for a in range(SIGNS)) for b in range(1, SIGNS)]
        single = [n / sum(single) for n in single]
        for a in range(SIGNS):
            row = [table.get((secret, a, b), 0) for b in range(1, SIGNS)]
            for b, n in enumerate(row, 1):
                chance[secret, a, b] = (n + 5 * single[b - 1]) / (sum(row) + 5)
    from math import log
    return [log(chance[True, a, b] / chance[False, a, b]) if b else 0.0 for a in range(SIGNS) for b in range(SIGNS)]


def token_score(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per character; above 0 the token looks random."""
    table = F.from_json(F.lit("[" + ",".join(f"{x:.5f}" for x in ratios) + "]"), "array<double>")
    signs = F.transform(F.filter(F.split(token, ""), lambda c: c != ""), lambda c: F.instr(F.lit(LETTERS), c))
    total = F.aggregate(signs, F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("last")), lambda done, b: F.struct(
        (done["sum"] + F.get(table, done["last"] * SIGNS + b)).alias("sum"), b.alias("last")))
    return total["sum"] / F.greatest(F.length(token), F.lit(1))


def model_spans(text: Column, there: Column, ratios: list[float], threshold: float = 0.5) -> Column:
    """Long tokens with a letter and a digit that the random chain explains better."""
    def random_looking(token):
        return token.rlike("[A-Za-z]") & (token_score(token, ratios) > threshold)
    return _spans(text, TOKEN, "model", there["model"], random_looking)


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with an array column of all spans; the model adds only where no rule fits."""
    body = F.coalesce(F.col(text), F.lit(""))
    seen = docs.withColumn(into, present(body))
    named = seen.withColumn(into, F.struct(rule_spans(body, F.col(into)).alias("rules"), model_spans(body, F.col(into), ratios).alias("more")))
    added = apart(F.col(into)["more"], F.col(into)["rules"])
    return named.withColumn(into, in_order(F.concat(F.col(into)["rules"], added)))


def mask(text: Column, spans: Column, word: str = "[secret]") -> Column:
    """The text with every span replaced by ``word``; overlapping spans become one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    done = F.aggregate(spans, start, lambda d, s: F.when(s["end"] <= d["at"], d).otherwise(F.struct(
        F.when(s["start"] < d["at"], d["out"]).otherwise(F.concat(d["out"], F.substring(text, d["at"] + 1, s["start"] - d["at"]), F.lit(word))).alias("out"),
        s["end"].alias("at"))))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text) - done["at"])))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
