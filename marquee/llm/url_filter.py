"""URL filtering: written rules, then a template tree learned from labelled pages.

The paths of each host form a tree of segments, in which segments that hold a
digit are wildcards.  Branches whose share of good pages doesn't differ
significantly from that of their parent are merged into the template above
them, at every level and up to the whole host, and are judged by the common
figures.  Of the others, siblings that differ from their parent in the same way
form one template, and those that differ from these too are judged by their own.  A template is rejected when its purity, smoothed
towards that of the template above, is too low.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import saved

#: Pages that the share above a template counts for when its purity is smoothed.
PRIOR_PAGES = 20
MIN_PURITY = 0.5
#: Standard errors, and labelled pages, from which on a branch can differ from its parent.
SIGNIFICANT = 2.0
LEAST_PAGES = 5
CHAIN = "array<struct<depth:int,step:int,template:bigint>>"


def host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (rule, verdict) that fits the columns host and path, or null.

    A rule is a host and the start of a path.  It holds for the host and all
    its subdomains.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = (((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(slash + rest))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _segments() -> Column:
    """The segments of ``path`` with those that hold a digit as wildcards."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))


def _branches() -> Column:
    """Keys of the branches that lead to a page, from its host down: hashes of all ``segments`` so far."""
    return F.aggregate("segments", F.array(F.xxhash64("host")),
                       lambda known, s: F.concat(known, F.array(F.xxhash64(F.element_at(known, -1), s))))


def _distinct_branches(shapes: DataFrame) -> DataFrame:
    """(branch, step, template): templates of the branches that differ from their parents.

    Step 0 is the template that a branch shares with siblings on the same side
    of the parent's share, step 1 its own, if it differs from the shared one.
    """
    labelled = shapes.where("good + bad > 0").select(F.posexplode("branches").alias("depth", "branch"), "branches",
                                                     "good", "bad")
    counts = saved(labelled.withColumn("parent", F.get("branches", F.col("depth") - 1)).groupBy("branch")
                   .agg(F.first("parent").alias("parent"), F.sum("good").alias("good"), F.sum("bad").alias("bad"))
                   .where(F.col("good") + F.col("bad") >= LEAST_PAGES), "url-branches")
    above = counts.select(F.col("branch").alias("parent"), (F.col("good") / (F.col("good") + F.col("bad"))).alias("share"))
    n = F.col("good") + F.col("bad")
    apart = F.abs(F.col("good") / n - F.col("share")) > SIGNIFICANT * F.sqrt(F.col("share") * (1 - F.col("share")) / n)
    differing = counts.join(above, "parent").where(apart).withColumn(
        "template", F.xxhash64("parent", F.col("good") / n > F.col("share"))).drop("share")
    sides = differing.groupBy("template").agg((F.sum("good") / F.sum(n)).alias("share"))
    own = F.when(apart, F.array(F.col("template"), F.col("branch"))).otherwise(F.array("template"))
    return differing.join(sides, "template").select("branch", F.posexplode(own).alias("step", "template"))


def _smoothed(above: Column, level: Column, overall: Column) -> Column:
    """The purity of a template (good, bad) below one of purity ``above``.

    It is drawn towards the template above or the overall share, whichever is
    nearer to its own share: a branch that differs from its siblings is not
    held back by them.
    """
    n = level["good"] + level["bad"]
    own = F.coalesce(F.try_divide(level["good"], n), above)
    target = F.when(F.abs(own - above) <= F.abs(own - overall), above).otherwise(overall)
    return (level["good"] + PRIOR_PAGES * target) / (n + PRIOR_PAGES)


def judge_branches(shapes: DataFrame) -> DataFrame:
    """Judge shapes (leaf, branches, good, bad: labelled pages): leaf, depth of its template, purity."""
    overall = shapes.agg(((F.coalesce(F.sum("good"), F.lit(0)) + 1)
                          / (F.coalesce(F.sum("good") + F.sum("bad"), F.lit(0)) + 1)).alias("overall"))
    own = saved(_distinct_branches(shapes), "url-templates")
    below = (shapes.select("leaf", F.posexplode("branches").alias("depth", "branch")).where("depth > 0")
             .join(own, "branch").groupBy("leaf")
             .agg(F.array_sort(F.collect_list(F.struct("depth", "step", "template"))).alias("below")))
    host = F.array(F.struct(F.lit(0).alias("depth"), F.lit(0).alias("step"), F.get("branches", F.lit(0)).alias("template")))
    placed = saved(shapes.join(below, "leaf", "left")
                   .select("leaf", "good", "bad", F.concat(host, F.coalesce("below", F.array().cast(CHAIN))).alias("chain"))
                   .withColumn("template", F.element_at("chain", -1)["template"]), "url-shapes-placed")
    pools = placed.groupBy("template").agg(F.first("chain").alias("chain"), F.sum("good").alias("good"),
                                           F.sum("bad").alias("bad"))
    counts = pools.select(F.col("template").alias("above"), "good", "bad")
    levels = (pools.select("template", F.posexplode("chain").alias("level", "at"))
              .select("template", "level", F.col("at")["template"].alias("above"))
              .join(counts, "above", "left").groupBy("template")
              .agg(F.array_sort(F.collect_list(F.struct("level", F.coalesce("good", F.lit(0)).alias("good"),
                                                        F.coalesce("bad", F.lit(0)).alias("bad")))).alias("levels")))
    purity = F.aggregate("levels", F.col("overall"), lambda above, level: _smoothed(above, level, F.col("overall")))
    judged = levels.join(F.broadcast(overall)).select("template", purity.alias("purity"))  # one row
    return placed.join(judged, "template").select("leaf", F.element_at("chain", -1)["depth"].alias("depth"), "purity")

def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Judge every page (page_id, url) by the rules (rule, verdict), else by its template.

    ``labels`` holds page_id and good (boolean) for some pages.  Returns per
    row of ``pages``: page_id, host, path, rule (null where none fits),
    verdict (allow or block), template (the branch of the host that the page is
    judged by; empty for the whole host) and purity.  A null url or one without
    ``://`` has an empty host and path and is judged like any other.
    """
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    shaped = (parts.withColumn("segments", _segments()).withColumn("branches", _branches())
              .withColumn("leaf", F.element_at("branches", -1)))
    known = labels.where("page_id is not null and good is not null").groupBy("page_id").agg(F.min("good").alias("good"))
    shapes = saved(shaped.select("page_id", "leaf", "branches").join(known, "page_id", "left").groupBy("leaf")
                   .agg(F.first("branches").alias("branches"), F.count_if("good").alias("good"),
                        F.count_if(~F.col("good")).alias("bad")), "url-shapes")
    learned = F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow")
    template = F.array_join(F.slice("segments", F.lit(1), F.col("depth")), "/").alias("template")
    return (shaped.join(judge_branches(shapes), "leaf", "left").withColumn("fit", fitting_rule(rules))
            .select("page_id", "host", "path", F.col("fit")["rule"].alias("rule"),
                    F.coalesce(F.col("fit")["verdict"], learned).alias("verdict"), template, "purity"))
