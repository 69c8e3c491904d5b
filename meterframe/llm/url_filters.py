"""URL filters with history: was a page's address on a list when the page was fetched?

A list is kept as dated entries, each switching one rule on or off. They become intervals in which a
rule holds, and every capture is joined with the intervals around its fetch time. A rule is a host,
which covers its subdomains, or a host followed by the start of a path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def intervals(entries: DataFrame) -> DataFrame:
    """Validity intervals (rule, category, valid_from, valid_to) of dated entries.

    ``entries`` has rule, category, dated (timestamp) and listed (boolean: the rule is on or off from
    then on). ``valid_to`` is exclusive and null while a rule still holds. Of several entries for one
    moment, one that switches the rule off wins. Entries without rule, date or state are left out.
    """
    usable = entries.where("rule IS NOT NULL AND dated IS NOT NULL AND listed IS NOT NULL")
    states = usable.groupBy(F.lower(F.trim("rule")).alias("rule"), "category", "dated").agg(F.min("listed").alias("listed"))
    following = F.lead("dated").over(Window.partitionBy("rule", "category").orderBy("dated"))
    return states.withColumn("valid_to", following).where("listed").select(
        "rule", "category", F.col("dated").alias("valid_from"), "valid_to"
    )


def path_parts(entries: DataFrame) -> DataFrame:
    """One row with the greatest number of path parts of any rule, as ``deepest``."""
    return entries.where("rule IS NOT NULL").agg(F.coalesce(F.max(F.size(F.split("rule", "/")) - 1), F.lit(0)).alias("deepest"))


def rules_for(url: Column, deepest: Column) -> Column:
    """Every rule that could cover a URL: its host and parent domains, and the host with path starts.

    Path starts have up to ``deepest`` parts; no rule has more.
    """
    plain = F.lower(F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.\-]*://|[?#].*$", ""))
    authority = F.split_part(plain, F.lit("/"), F.lit(1))
    host = F.regexp_replace(authority, r"^.*@|:[0-9]*$|\.$", "")
    labels = F.split(host, r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    steps = F.split(plain, "/")
    parts = F.slice(F.filter(F.slice(steps, F.lit(2), F.size(steps)), lambda p: p != ""), F.lit(1), deepest)
    paths = F.transform(
        F.when(F.size(parts) > 0, F.sequence(F.lit(1), F.size(parts))).otherwise(F.array().cast("array<int>")),
        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, F.lit(1), i), "/")),
    )
    return F.when(host != "", F.array_distinct(F.concat(parents, paths)))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Adds ``blocked``, ``rule``, ``category`` and ``listed_since`` to every capture.

    ``captures`` has url and fetched_at. Of several rules that held at that time, the longest is
    named, then the first by rule, category and date. A capture without URL or fetch time is not
    blocked. Repeated rows are judged alike; input columns with the names of added ones are replaced.
    """
    added = ("blocked", "rule", "category", "listed_since")
    own = captures.drop(*added)
    # The answer depends on address and time alone, so equal captures are looked up once.
    asked = own.select("url", "fetched_at").where("url IS NOT NULL AND fetched_at IS NOT NULL").distinct()
    bounded = asked.crossJoin(F.broadcast(path_parts(entries)))
    keys = bounded.select("url", "fetched_at", F.explode(rules_for(F.col("url"), F.col("deepest"))).alias("rule"))
    during = (F.col("valid_from") <= F.col("fetched_at")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    active = keys.join(intervals(entries), "rule").where(during)
    order = F.struct((-F.length("rule")).alias("n"), "rule", "category", "valid_from")
    first = active.groupBy("url", "fetched_at").agg(F.min(order).alias("entry"))
    joined = own.join(first, ["url", "fetched_at"], "left")
    return joined.select(
        *[F.col(f"`{c}`") for c in own.columns],
        F.col("entry").isNotNull().alias("blocked"),
        F.col("entry.rule").alias("rule"),
        F.col("entry.category").alias("category"),
        F.col("entry.valid_from").alias("listed_since"),
    )
