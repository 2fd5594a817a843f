"""URL filter: which addresses to crawl, from listed rules and from labelled pages.

The paths of each host form a tree of templates.  Level by level, a path segment stays
as it is only where it stands for many pages whose labels differ clearly from those of
its siblings.  All other segments under the same parent become one wildcard ``*``.
Segments that stay but have much the same share of good pages are merged into one branch,
``{ads+2}`` for ``ads`` and two others.  A template is done, and ends in ``/**``, when its
pages are few or have labels of one kind only, so the tree is as deep as the labels ask for.
A template is rejected when the smoothed share of its good pages is below ``purity``;
templates without labels have the share of the whole table.

Listed rules come before templates.  A rule covers its host, all subdomains and all
paths that start with its path, and the longest rule wins.

A null URL, or one without ``://``, has an empty host and path and is judged like any
other.  Repeated pages count as often as they occur.  An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.texts import kept_once

ALLOW, BLOCK = "allow", "block"
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
#: Pages that a segment needs to stay apart, and the standard errors its labels must differ by.
SUPPORT, DIFFERENCE = 50, 3.0
#: Steps in the share of good pages by which the segments of a parent are compared.
STEPS = 100
#: Weight of the table's share of good pages in a template, in pages, and the share a template needs.
PRIOR, PURITY = 10.0, 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path without query and fragment; both empty without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules that covers the address, or null."""

    def covers(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")

    fits = [F.when(covers(rule), F.lit(rule)) for rule in sorted(rules, key=len, reverse=True)]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _share(prior: float = 0.0, overall: float = 0.0) -> Column:
    return (F.sum(F.col("good").cast("int")) + prior * overall) / (F.count("good") + prior)


def merged_branches(apart: DataFrame) -> DataFrame:
    """(template, segment, branch): segments of one parent with similar shares of good pages get one branch.

    ``apart`` has the number of ``labelled`` and ``good`` pages of each segment.  They are added up
    per step of the share first, so that no task orders all segments of a parent.
    """
    step = F.floor(STEPS * F.col("good") / F.col("labelled")).alias("step")
    steps = apart.groupBy("template", step).agg(
        F.sum("labelled").alias("labelled"), F.sum("good").alias("good"), F.min("segment").alias("first"), F.count("segment").alias("n")
    )
    order = Window.partitionBy("template").orderBy("step")
    labelled, good = F.lag("labelled").over(order), F.lag("good").over(order)
    both = (F.col("good") + good) / (F.col("labelled") + labelled)
    error = F.sqrt(both * (1 - both) * (1 / F.col("labelled") + 1 / labelled))
    unlike = F.abs(F.col("good") / F.col("labelled") - good / labelled) > DIFFERENCE * error
    steps = steps.withColumn("opens", F.coalesce(unlike, F.lit(True)).cast("int"))
    steps = steps.withColumn("group", F.sum("opens").over(order))
    group = Window.partitionBy("template", "group")
    first, others = F.min("first").over(group), F.sum("n").over(group) - 1
    branch = F.when(others == 0, first).otherwise(F.format_string("{%s+%d}", first, others))
    named = steps.select("template", "step", branch.alias("branch"))
    return apart.select("template", "segment", step).join(named, ["template", "step"]).drop("step")


def templates(addresses: DataFrame) -> DataFrame:
    """``addresses`` (host, path, good and others) with the ``template`` of each."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = kept_once(addresses.withColumn("segments", segments).withColumn("template", F.col("host")))
    done, level = [], 0
    while True:
        rows = rows.withColumn("segment", F.get("segments", F.lit(level)))
        counts = F.count(F.lit(1)).alias("pages"), F.count("good").alias("labelled"), F.count_if("good").alias("good")
        own = rows.filter(F.col("segment").isNotNull()).groupBy("template", "segment").agg(*counts)
        parents = own.groupBy("template").agg(
            F.sum("pages").alias("all_pages"), F.sum("labelled").alias("all_labelled"), F.sum("good").alias("all_good")
        )
        mixed = (F.col("all_good") > 0) & (F.col("all_good") < F.col("all_labelled"))
        parents = kept_once(parents.filter((F.col("all_pages") >= SUPPORT) & mixed))
        if parents.isEmpty():
            break
        share = F.col("all_good") / F.col("all_labelled")
        error = F.sqrt(share * (1 - share) / F.col("labelled"))
        differs = F.abs(F.col("good") / F.col("labelled") - share) > DIFFERENCE * error
        apart = own.filter((F.col("pages") >= SUPPORT) & (F.col("labelled") > 0)).join(parents, "template").filter(differs)
        branches = merged_branches(kept_once(apart.select("template", "segment", "labelled", "good")))
        goes_on = F.col("segment").isNotNull() & F.col("open").isNotNull()
        named = rows.join(parents.select("template", F.lit(True).alias("open")), "template", "left")
        named = named.join(branches, ["template", "segment"], "left").withColumn("open", goes_on)
        below = F.when(F.col("open"), F.concat(F.lit("/"), F.coalesce("branch", F.lit("*"))))
        rest = F.when(F.col("segment").isNotNull(), "/**").otherwise("")
        named = kept_once(named.withColumn("template", F.concat("template", F.coalesce(below, rest))).drop("segment", "branch"))
        done.append(named.filter(~F.col("open")).drop("open", "segments"))
        rows, level = named.filter("open").drop("open"), level + 1
    rest = F.when(F.col("segment").isNotNull(), "/**").otherwise("")
    last = rows.withColumn("template", F.concat("template", rest)).drop("segment", "segments")
    return reduce(DataFrame.unionByName, done, last)


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, purity: float = PURITY) -> DataFrame:
    """Per row of ``pages`` (page_id, url, good): host, path, rule, template and verdict.

    ``good`` is the label of the page, null where it has none.
    """
    host, path = host_and_path(F.col("url"))
    rows = kept_once(templates(pages.select("page_id", "good", host.alias("host"), path.alias("path"))))
    overall = rows.agg(_share().alias("share")).first()["share"]
    overall = 1.0 if overall is None else overall
    known = rows.filter(F.col("good").isNotNull()).groupBy("template").agg(_share(PRIOR, overall).alias("purity"))
    judged = rows.join(known, "template", "left").withColumn("purity", F.coalesce("purity", F.lit(overall)))
    listed = reduce(lambda chosen, r: chosen.when(F.col("rule") == r[0], r[1]), rules.items(), F.when(F.lit(False), ""))
    by_template = F.when(F.col("purity") < purity, BLOCK).otherwise(ALLOW)
    return judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "rule", F.coalesce(listed, by_template).alias("verdict"), "template", "purity"
    )


def url_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page of the folder.

    The first number in a path is the number of the document that the page shows.  Pages
    of labelled documents are good if the document is of good quality and not toxic.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    labels = labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    number = F.regexp_extract(host_and_path(F.col("url"))[1], "/([0-9]{1,18})", 1).try_cast("long")
    return judge_urls(pages.withColumn("doc_id", number).join(labels, "doc_id", "left"))
