"""URL filtering by fixed host and path rules, and by association rules for what those leave open.

The fixed rules label the URLs that they decide. FP-growth then finds combinations of URL tokens that
go with a label often and reliably enough, and these mined rules judge the other URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, on paths that start with ``path``."""
    verdict: str
    host: str
    path: str = "/"


RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for URLs without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: tuple[UrlRule, ...] = RULES) -> Column:
    """The longest fitting rule as a struct of ``rule`` (host and path) and ``verdict``; null if none fits."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Every host label, path segment and query name of a URL, with its scheme and anchor, as distinct sorted tokens.

    Segments after the first also count with each number as 0, so that numbered pages have a token in common.
    """
    labels, steps = F.split(host, r"\."), F.split(path, "/")
    pages = F.slice(steps, 3, F.greatest(F.size(steps), F.lit(1)))
    names = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    tokens = {
        "top": F.array(F.element_at(labels, -1)), "domain": F.array(F.regexp_extract(host, r"[^.]+\.[^.]+$", 0)),
        "first": F.array(F.element_at(labels, 1)), "label": F.slice(labels, 1, F.size(labels) - 1),
        "folder": F.array(F.get(steps, F.lit(1))),
        "page": F.concat(pages, F.transform(pages, lambda step: F.regexp_replace(step, r"\d+", "0"))),
        "query": F.transform(names, lambda name: F.substring_index(name, "=", 1)),
        "scheme": F.array(F.regexp_extract(url, r"^([^:/?#]+)://", 1)), "anchor": F.array(F.regexp_extract(url, r"#(.*)$", 1)),
    }
    named = F.concat(*[F.transform(values, lambda value, name=name: F.concat(F.lit(f"{name}="), value))
                       for name, values in tokens.items()])
    return F.array_sort(F.array_distinct(F.filter(named, lambda t: t.isNotNull() & ~t.endswith("="))))


def group_tokens(labelled: DataFrame, min_support: float) -> tuple[dict[str, str], dict[str, tuple[str, int]]]:
    """The item of each token that is frequent enough in ``labelled`` to be in a rule, and the items that go with one verdict only.

    Tokens that stand in exactly the same rows share an item, as any of them makes the same rules as all of them.
    So parts that always go together, such as the parameters of one link, don't multiply the combinations. There
    are at most as many frequent tokens as a row has on average, divided by ``min_support``. The second part has the
    verdict and the number of rows of each item that always has the same verdict.
    """
    rows = F.sum(F.xxhash64("tokens").cast("decimal(20,0)"))  # equal for equal sets of rows
    counted = labelled.select("tokens", "verdict", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("met"), rows.alias("rows"), F.min("verdict").alias("low"), F.max("verdict").alias("high"),
    ).where(F.col("met") >= min_support * labelled.count())
    same = counted.groupBy("met", "rows", "low", "high").agg(F.array_sort(F.collect_list("token")).alias("tokens")).collect()
    items = {token: group["tokens"][0] for group in same for token in group["tokens"]}
    return items, {group["tokens"][0]: (group["low"], group["met"]) for group in same if group["low"] == group["high"]}


def token_items(tokens: Column, groups: dict[str, str]) -> Column:
    """The sorted distinct items of the tokens that have one."""
    texts = lambda values: F.array(*map(F.lit, values)).cast("array<string>")
    item = F.map_from_arrays(texts(groups), texts(groups.values()))
    return F.array_sort(F.array_distinct(F.array_compact(F.transform(tokens, lambda token: F.try_element_at(item, token)))))


def mine_rules(labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.9) -> DataFrame:
    """``rule_id``, ``tokens``, ``verdict``, ``confidence`` and ``support`` from ``tokens`` and ``verdict``."""
    label = F.concat(F.lit("verdict "), F.col("verdict"))
    baskets = labelled.where("verdict IS NOT NULL").select(F.array_append("tokens", label).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    verdict = F.col("consequent")[0]
    return model.associationRules.where(verdict.startswith("verdict ")).select(
        F.xxhash64(F.array_sort("antecedent"), verdict).alias("rule_id"), F.array_sort("antecedent").alias("tokens"),
        F.substring_index(verdict, " ", -1).alias("verdict"), "confidence", "support")


def match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct ``items`` of ``baskets`` that a rule fits, the ``mined`` verdict and its ``confidence``.

    The rules are indexed by item. A rule fits when all of its items are met; the most confident one wins, then the
    one with fewer items, more support, and blocking before allowing. So a longer rule matters only if it is more confident than its parts.
    """
    index = rules.select("rule_id", "verdict", "confidence", "support", F.size("tokens").alias("size"),
                         F.explode("tokens").alias("item"))
    best = F.max(F.struct("confidence", -F.col("size"), "support", "verdict"))
    return (
        baskets.select("items").distinct().select("items", F.explode("items").alias("item")).join(index, "item")
        .groupBy("items", "rule_id", "verdict", "confidence", "support", "size").agg(F.count("*").alias("met"))
        .where("met = size").groupBy("items").agg(best.alias("best"))
        .select("items", F.col("best.verdict").alias("mined"), F.col("best.confidence").alias("confidence"))
    )


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, min_support: float = 0.005,
               min_confidence: float = 0.9) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``confidence`` for each row of ``pages``.

    The longest fixed rule that fits decides, with ``confidence`` null. Otherwise the mined rules do, and a URL that
    none of them fits is allowed. Rows that repeat an id or URL are judged alike; null URLs, and those without
    ``://``, have an empty host and path and are allowed.
    """
    host, path = split_url(F.col("url"))
    judged = (
        pages.select("page_id", "url", host.alias("host"), path.alias("path"))
        .withColumn("fixed", longest_rule(F.col("host"), F.col("path"), rules))
        .select("page_id", "host", "path", "fixed.rule", F.col("fixed.verdict").alias("verdict"),
                url_tokens(F.coalesce("url", F.lit("")), F.col("host"), F.col("path")).alias("tokens"))
    )
    labelled = judged.where("verdict IS NOT NULL")
    groups, settled = group_tokens(labelled, min_support)
    judged = judged.withColumn("items", token_items(F.col("tokens"), groups)).drop("tokens")
    # An item that always has one verdict is a rule with confidence 1 by itself, and no combination beats it. So such items stay out of
    # the mining, and so do all that no other URL has: each of them would double the number of combinations.
    known = F.array(*[F.struct(F.lit(item), F.lit(verdict), F.lit(met)) for item, (verdict, met) in settled.items()])
    certain = judged.sparkSession.range(1).select(F.inline(known.cast("array<struct<item: string, verdict: string, met: bigint>>")))
    array = lambda values: F.array(*map(F.lit, values)).cast("array<string>")
    undecided = judged.where(F.col("verdict").isNull() & ~F.arrays_overlap("items", array(settled)))
    needed = [row[0] for row in undecided.select(F.explode("items")).distinct().collect()]
    open_items = F.array_intersect("items", array(needed))
    rules = mine_rules(judged.select(open_items.alias("tokens"), "verdict"), min_support, min_confidence).unionByName(
        certain.select(F.xxhash64("item").alias("rule_id"), F.array("item").alias("tokens"), "verdict", F.lit(1.0).alias("confidence"),
                       (F.col("met") / F.lit(max(labelled.count(), 1))).alias("support")))
    mined = match_rules(judged.where("verdict IS NULL"), rules)
    return judged.join(mined, "items", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "mined", F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("verdict").isNull(), F.col("confidence")).alias("confidence"))
