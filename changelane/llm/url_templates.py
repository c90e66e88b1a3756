"""URL filters: host and path rules, then a tree of path templates judged by labelled purity.

Paths of a host form a tree of segments, grown from the labelled pages as deep as their paths go. A
segment whose labels differ significantly from those of its parent is a branch of its own, however
small its share of the host; segments that are statistically alike, such as numbers and titles, merge into the
wildcard ``*``. The smoothed purity of the deepest branch that fits a page decides: templates below the
threshold are rejected. Each level costs one pass over the labelled paths that still have mixed labels. Only
DataFrame functions are used.

Defined results for odd input: a url that is null or has no ``://`` has an empty host and path and
is judged like any other template; paths without labelled pages get the purity of the deepest branch they
reach, and hosts without any get that of all labelled pages; a segment that reads ``*`` counts as variable; repeated rows get equal verdicts each; an empty
table gives an empty result; without labels nothing is rejected.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelane.session import new_work_dir

# Site rules: host, start of the path, verdict. A host stands for its subdomains too.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(host: Column, path: Column, rules=SITE_RULES) -> Column:
    """The longest rule that fits, as struct(rule, verdict); null where none does."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for h, p, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
        out = F.when(fits, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))
                     ).otherwise(out)
    return out


def _differs(z: float) -> Column:
    """Whether the share of good pages is more than ``z`` standard errors away from the parent's purity."""
    error = F.sqrt(F.greatest(F.col("_up") * (1 - F.col("_up")), F.lit(1e-4)) / F.col("n"))
    return F.abs(F.col("good") / F.col("n") - F.col("_up")) > z * error


def grow_tree(labelled: DataFrame, prior: float, min_pages: int, strength: float, z: float) -> list[DataFrame]:
    """The tree's levels, hosts first: ``parent, child, purity`` of each branch.

    ``labelled`` has host, segments and good (0 or 1); ``prior`` is the purity above all hosts. A segment
    becomes a branch of its own if at least ``min_pages`` labelled pages have it and their labels differ from
    the parent's purity; all others are variable and share the branch ``*``. A branch grows on as long as
    its labels are mixed and ``min_pages`` pages have them: below one with equal labels, no part can differ.
    """
    spark, work, totals = labelled.sparkSession, new_work_dir(labelled.sparkSession, "url_tree"), [
        F.sum("n").alias("n"), F.sum("good").alias("good")]
    rows = (labelled.groupBy(F.concat(F.array("host"), "segments").alias("parts"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"))
            .withColumns({"parent": F.lit(""), "_up": F.lit(prior)}))
    levels: list[DataFrame] = []
    while not rows.isEmpty():
        level = len(levels)
        rows = rows.withColumn("part", F.get("parts", F.lit(level)))
        if level:
            own = rows.groupBy("parent", "_up", "part").agg(*totals).where(
                (F.col("n") >= min_pages) & (F.col("part") != "*") & _differs(z))
            rows = rows.join(own.select("parent", "part", F.col("part").alias("child")), ["parent", "part"], "left")
            rows = rows.withColumn("child", F.coalesce("child", F.lit("*")))
        else:
            rows = rows.withColumn("child", F.col("part"))
        smoothed = (F.col("good") + strength * F.col("_up")) / (F.col("n") + strength)
        mixed = (F.col("n") >= min_pages) & (F.col("good") > 0) & (F.col("good") < F.col("n"))
        rows.groupBy("parent", "_up", "child").agg(*totals).select(
            "parent", "child", F.when(_differs(z), smoothed).otherwise(F.col("_up")).alias("purity"),
            mixed.alias("grows")).write.parquet(f"{work}/branches-{level}")
        branches = spark.read.parquet(f"{work}/branches-{level}")
        levels.append(branches.drop("grows"))
        name = F.concat_ws("/", F.when(F.lit(level > 0), F.col("parent")), "child")
        (rows.where(F.size("parts") > level + 1).join(branches.where("grows").drop("grows"), ["parent", "child"])
         .select("parts", "n", "good", name.alias("parent"), F.col("purity").alias("_up"))
         .write.parquet(f"{work}/rows-{level + 1}"))
        rows = spark.read.parquet(f"{work}/rows-{level + 1}")
    return levels


def descend(urls: DataFrame, levels: list[DataFrame], prior: float) -> DataFrame:
    """``urls`` (with host and segments) plus the deepest ``template`` that fits each, and its ``purity``."""
    out = urls.withColumn("template", F.col("host"))
    for level, branches in enumerate(levels):
        if level == 0:
            hosts = branches.select(F.col("child").alias("template"), "purity")
            out = out.join(hosts, "template", "left")
            continue
        # Parents of a level have as many segments as the level, so pages that stopped higher up match none.
        out = out.withColumn("_part", F.get("segments", F.lit(level - 1)))
        own = branches.where("child <> '*'").select(F.col("parent").alias("template"), F.col("child").alias("_part"),
                                                    F.col("purity").alias("_own"))
        rest = branches.where("child = '*'").select(F.col("parent").alias("template"), F.col("purity").alias("_rest"))
        out = out.join(own, ["template", "_part"], "left").join(rest, "template", "left")
        step = F.when(F.col("_own").isNotNull(), F.col("_part")).when(
            F.col("_part").isNotNull() & F.col("_rest").isNotNull(), F.lit("*"))
        out = out.withColumns({
            "template": F.concat_ws("/", "template", step),
            "purity": F.coalesce("_own", F.when(F.col("_part").isNotNull(), F.col("_rest")), "purity"),
        }).drop("_part", "_own", "_rest")
    return out.withColumn("purity", F.coalesce("purity", F.lit(prior)) if levels else F.lit(prior))


def judge(pages: DataFrame, labels: DataFrame, rules=SITE_RULES, threshold: float = 0.5, min_pages: int = 5,
          strength: float = 5.0, z: float = 3.0) -> DataFrame:
    """Verdict on every page: ``page_id, host, path, rule, verdict, template, purity``.

    ``pages`` has page_id and url; ``labels`` has page_id and good (1 for pages worth keeping).
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != ""))
    known = labels.where(F.col("good").isNotNull()).groupBy("page_id").agg(F.min("good").alias("good"))
    labelled = urls.join(known, "page_id")
    prior = labelled.agg(F.avg("good")).first()[0]
    levels = [] if prior is None else grow_tree(labelled, prior, min_pages, strength, z)
    out = descend(urls, levels, 1.0 if prior is None else prior)
    ruled = site_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("purity") < threshold, F.lit("block")).otherwise(F.lit("allow"))
    return out.select("page_id", "host", "path", ruled["rule"].alias("rule"),
                      F.coalesce(ruled["verdict"], learned).alias("verdict"), "template", "purity")
