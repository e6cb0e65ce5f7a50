"""URL rules answered by a cascade of Bloom filters.

The first filter holds the listed keys. The second holds the keys of the corpus that the first one
takes for listed by mistake, the third the listed keys that the second one mistakes, and so on until
no mistake is left. For every key of the corpus the answer is then exact, and judging a page needs
neither a join nor the list itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.common import staged
from lakeworks.session import load

BITS_PER_KEY, HASHES = 12, 6
MAX_BITS = 1 << 26  # 8 MB; a longer list gets fuller filters and more levels, not wrong answers
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"),
         ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased and path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def _rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """All keys under which a rule for this URL could be listed: domains above it, starts of the path."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths])
    starts = F.filter(starts, lambda s: s.isNotNull())
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))


def _places(key: Column, level: int, n_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level * HASHES + i), key), F.lit(n_bits)) for i in range(HASHES)]


def _filter_bits(keys: DataFrame, level: int) -> tuple[int, Column]:
    """One filter over a column ``key``: its number of bits and its bytes."""
    n_bits = min(MAX_BITS, 64 * (16 + keys.count() * BITS_PER_KEY // 64))
    place = keys.select(F.explode(F.array(*_places(F.col("key"), level, n_bits))).alias("p"))
    one = F.expr("shiftleft(1L, CAST(p % 64 AS INT))")
    words = (place.select(F.expr("p div 64").alias("word"), one.alias("bits"))
             .unionByName(keys.sparkSession.range(n_bits // 64).select(
                 F.col("id").alias("word"), F.lit(0).cast("long").alias("bits")))
             .groupBy("word").agg(F.bit_or("bits").alias("bits")))
    in_order = F.array_sort(F.collect_list(F.struct("word", "bits")))
    text = words.agg(F.array_join(F.transform(
        in_order, lambda w: F.lpad(F.hex(w["bits"]), 16, "0")), "")).first()[0]
    return n_bits, F.unhex(F.lit(text))


def _in_filter(key: Column, level: int, n_bits: int, content: Column) -> Column:
    def bit(p: Column) -> Column:
        at = F.floor(p / 64) * 8 + 8 - F.floor(p % 64 / 8)  # words are stored highest byte first
        byte = F.conv(F.hex(F.substring(content, at.cast("int"), F.lit(1))), 16, 10).cast("int")
        return F.pmod(F.floor(byte / F.pow(F.lit(2), p % 8)), F.lit(2)) == 1
    return reduce(Column.__and__, [bit(p) for p in _places(key, level, n_bits)])


def filter_cascade(listed: DataFrame, universe: DataFrame):
    """Build a cascade for the listed keys that is exact on every key of ``universe`` (column key).

    Returns a function from a key column to a boolean column.
    """
    universe = universe.select("key").distinct()
    inside = staged(listed.select("key").distinct(), "listed_keys")
    outside = staged(universe.join(inside, "key", "left_anti"), "other_keys")
    levels: list[tuple[int, Column]] = []
    while not inside.isEmpty():
        level = len(levels)
        levels.append(_filter_bits(inside, level))
        mistaken = outside.where(_in_filter(F.col("key"), level, *levels[level]))
        inside, outside = staged(mistaken, "mistaken_keys"), inside

    def member(key: Column) -> Column:
        answer = F.lit(len(levels) % 2 == 1)
        for level in reversed(range(len(levels))):
            answer = F.when(_in_filter(key, level, *levels[level]), answer).otherwise(level % 2 == 1)
        return answer

    return member


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Judge each page's URL by rules for hosts and paths.

    ``pages`` needs page_id and url, ``rules`` action (allow or block), host and path; other columns
    are ignored. A rule fits its host and all subdomains where the URL's path starts with the rule's
    path; the longest one wins, and allow wins over block for the same key. Returns one row per page
    row: page_id, host, path, rule (host and path, else null) and verdict; URLs in no list are
    allowed. Null URLs and those without ``://`` have an empty host and path. Rules that hold a null
    are ignored.
    """
    rules = (rules.dropna(subset=["action", "host", "path"])
             .select("action", F.concat("host", "path").alias("key"), F.length("path").alias("n")))
    lengths = sorted(r["n"] for r in rules.select("n").distinct().collect())
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    keys = _rule_keys(F.col("host"), F.col("path"), lengths)
    universe = staged(parts.select("host", "path").distinct()
                      .select(F.explode(keys).alias("key")).distinct(), "url_keys")
    blocked = filter_cascade(rules.where("action = 'block'"), universe)
    allowed = filter_cascade(rules.where("action = 'allow'"), universe)

    def judged(key: Column) -> Column:
        action = F.when(allowed(key), "allow").when(blocked(key), "block")
        return F.struct(F.length(key).alias("n"), key.alias("key"), action.alias("action"))

    fitting = F.filter(F.transform(keys, judged), lambda r: r["action"].isNotNull())
    best = parts.withColumn("best", F.array_max(fitting))
    return best.select("page_id", "host", "path", F.col("best.key").alias("rule"),
                       F.coalesce("best.action", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every URL of the whole page table."""
    rules = spark.createDataFrame(RULES, "action string, host string, path string")
    return judge_urls(load(spark, tables_dir, "pages"), rules)
