"""URL filtering by given rules and, where none applies, by path templates learned from them.

The pages that a rule decides are labelled examples. Their hosts' paths form a
tree of templates: a segment that varies from page to page becomes ``*``, and a
branch whose blocked share doesn't differ significantly from that of its
parent is merged into it. Every template has a purity, the share of blocked
pages smoothed towards its parent's, and pages under templates that are mostly
blocked are blocked. Hosts without labelled pages fall back on the templates
of all hosts together. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit import tables

#: Nodes of the template tree that are sent to all tasks, those with the most templates below them.
TOP_NODES = 1000

#: (host, start of the path, verdict)
Rule = tuple[str, str, str]

RULES: tuple[Rule, ...] = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a URL; both empty for null or without ``://``."""
    whole = F.instr(url, "://") > 0
    after = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    empty = F.lit("")
    return F.when(whole, lowered).otherwise(empty), F.when(whole, path).otherwise(empty)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as struct (rule, verdict), or null.

    A rule fits its host and all subdomains, for paths that start with its own.
    """
    found = F.lit(None)
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, varied: float = 0.3, prior: float = 4.0, deviations: float = 2.0) -> DataFrame:
    """page_id, host, path, rule, verdict, template and purity for every row of ``pages``.

    ``varied`` is the number of distinct values per page from which a segment
    of a host counts as variable; segments with a digit always do. ``prior``
    is how many pages the parent's purity weighs, and ``deviations`` how many
    standard errors set a branch apart. Without any labelled page all purities
    are 0 and the pages allowed.
    """
    host, path = split_url(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != ""))

    # Segments of each host and depth that vary; counted by value first, so a large host is no single task's work.
    values = judged.select("host", F.posexplode("segments").alias("depth", "value")).where(~F.col("value").rlike("[0-9]")).groupBy("host", "depth", "value").count()
    loose = (
        values.groupBy("host", "depth").agg(F.count("*").alias("n_values"), F.sum("count").alias("n"))
        .where((F.col("n") >= 20) & (F.col("n_values") > varied * F.col("n")))
        .groupBy("host").agg(F.collect_set("depth").alias("loose"))
    )
    shaped = judged.join(loose, "host", "left").withColumn(
        "shape",
        F.transform("segments", lambda s, i: F.when(s.rlike("[0-9]") | F.coalesce(F.array_contains("loose", i), F.lit(False)), F.lit("*")).otherwise(s)),
    )

    # The tree has a node per branch of a template, once within its host and once over all hosts.
    label = F.when(F.col("found.verdict") == "block", 1).when(F.col("found").isNotNull(), 0)
    templates = shaped.groupBy("host", "shape").agg(F.count(label).alias("n"), F.sum(label).alias("blocked"))
    branches = templates.withColumn("own", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "host", "shape", "n", "blocked", "own", F.when(F.col("own"), F.col("host")).otherwise("").alias("scope"),
        F.explode(F.transform(F.sequence(F.lit(0), F.size("shape")), lambda d: F.slice("shape", F.lit(1), d))).alias("branch"),
    )
    node = ["own", "scope", "branch"]
    nodes = branches.groupBy(*node).agg(F.sum("n").alias("pages"), F.sum("blocked").alias("bad"), F.count("*").alias("below")).where("pages > 0")
    # All templates are below the root, and many below a few other nodes. These don't go through a join by key.
    top = nodes.orderBy(F.desc("below")).limit(TOP_NODES).drop("below")
    found = branches.join(F.broadcast(top), node, "left")
    placed = found.where("pages IS NOT NULL").unionByName(found.where("pages IS NULL").drop("pages", "bad").join(nodes.drop("below"), node))
    # From the root down to the page's own template; at each depth the host's node follows that of all hosts.
    above = (
        placed.groupBy("host", "shape")
        .agg(F.array_sort(F.collect_list(F.struct(F.size("branch").alias("depth"), "own", "branch", "pages", "bad"))).alias("above"))
    )

    def descend(at: Column, node: Column) -> Column:
        p = at["purity"]
        error = F.sqrt(F.greatest(p * (1 - p), F.lit(0.01)) / node["pages"])
        apart = F.abs(node["bad"] / node["pages"] - p) > deviations * error
        smoothed = (node["bad"] + prior * p) / (node["pages"] + prior)
        name = F.concat(F.when(node["own"], F.col("host")).otherwise("*"), F.lit("/"), F.array_join(node["branch"], "/"))
        return F.when(apart, F.struct(smoothed.alias("purity"), name.alias("template"))).otherwise(at)

    root = F.struct(F.lit(0.0).alias("purity"), F.lit("*/").alias("template"))
    purity = above.select("host", "shape", F.aggregate("above", root, descend).alias("at"))
    return shaped.join(purity, ["host", "shape"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("at.purity") > 0.5, "block").otherwise("allow")).alias("verdict"),
        F.col("at.template").alias("template"), F.coalesce("at.purity", F.lit(0.0)).alias("purity"),
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the URL of every page of a folder of tables."""
    return filter_urls(tables.load(spark, base_dir, "pages").select("page_id", "url"))
