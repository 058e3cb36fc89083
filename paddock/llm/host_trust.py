"""Allows or blocks web addresses: by rules where one fits, and elsewhere by whom their host keeps company with.

Hosts that rules allow pages of are trusted, hosts that rules block pages of are
distrusted. Trust flows along links, as who is linked from trusted hosts deserves
some of it. Distrust flows against them, as who links to blocked hosts deserves
some of that. Both are personalised PageRanks: what starts at the judged hosts
and loses a fixed part at every step. A host is also linked with its parent
domain both ways, as one owner runs both.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paddock.session import shared_dir, work_dir

PASSED_ON = 0.7
# What is still on its way when propagation ends, as a part of all that started.
LEFT = 0.001
# A host is blocked if more than this part of what reached it is distrust.
THRESHOLD = 0.5
# Links of one host that go to a task together; a host with more is dealt to several.
LINKS_AT_ONCE = 10_000
# Steps between two checkpoints.
STEPS_AT_ONCE = 5

ADDRESS = r"^(?s).*?://([^/?#]*)([^?#]*)"
# What an attribute links to, if it names a host.
LINK = r"""(?i)href\s*+=\s*+["']?+\s*+(?:[a-z][a-z0-9+.-]*+:)?+//([^/?#"'\s<>]++)"""


class Rule(NamedTuple):
    """``where``: a host and the start of a path, as in ``example.org/en/``; fits the host and all its subdomains."""

    where: str
    verdict: str


RULES = (Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"), Rule("com/fr/", "allow"), Rule("com/de/", "block"))


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host(url: Column) -> Column:
    """What is between the first ``://`` and the path, in lower case; empty for null and without ``://``."""
    return _lower(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def fitting(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``where`` and ``verdict``, or null. Of equally long ones a blocking one wins.

    Every address is held against every rule, so this is for lists that people write.
    """
    none = F.lit(None).cast("struct<where: string, verdict: string>")
    tried = [none]
    for rule in sorted(rules, key=lambda rule: (-len(rule.where), rule.verdict != "block", rule.where)):
        domain, start = rule.where.split("/", 1)
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{domain}")) & F.startswith(path, F.lit(f"/{start}"))
        tried.append(F.when(fits, F.struct(F.lit(rule.where).alias("where"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*tried)


def host_links(pages: DataFrame) -> DataFrame:
    """``src``, ``dst`` and ``weight`` (pages with such a link) of all links between hosts.

    ``pages`` has ``host`` and ``html``. A host and its parent domain are linked
    both ways, as by one page; domains of a single label are nobody's parents.
    """
    found = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK), 1), _lower))
    links = (pages.select(F.col("host").alias("src"), F.explode(found).alias("dst")).groupBy("src", "dst").agg(F.count("*").alias("weight")))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    names = (pages.select("host").distinct().unionByName(links.select(F.col("dst").alias("host"))).distinct()
             .where((F.size(labels) > 2) & ~F.col("host").rlike("^[0-9.:]*$")))
    parents = (names.select(F.explode(F.arrays_zip(F.slice(suffixes, 1, F.size(suffixes) - 1).alias("src"), F.slice(suffixes, 2, F.size(suffixes)).alias("dst"))).alias("pair"))
               .select("pair.*").distinct().withColumn("weight", F.lit(1).cast("long")))
    return (links.unionByName(parents).unionByName(parents.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
            .where("src != dst AND src != ''").groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def propagate(seeds: DataFrame, links: DataFrame, passed_on: float = PASSED_ON, left: float = LEFT) -> DataFrame:
    """What reaches each host of what starts at ``seeds`` (``host``, ``trust``, ``distrust``): one row for each host reached.

    Trust follows ``links``, distrust goes against them, each in proportion to
    their weight. Every step passes on a fixed part, so after a number of steps
    known beforehand no more than ``left`` of all that started is on its way.
    """
    shared_dir(seeds.sparkSession)
    both = (links.select(F.lit("trust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("target"), "weight")
            .unionByName(links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("host"), F.col("src").alias("target"), "weight")))
    # A host with very many links is dealt to several parts, and what it passes on goes to each of them.
    leaving = both.groupBy("kind", "host").agg(F.sum("weight").alias("total"), F.ceil(F.count("*") / LINKS_AT_ONCE).cast("int").alias("parts"))
    onward = leaving.select("kind", F.col("host").alias("target"), F.col("parts").alias("next_parts"))
    steps = (both.join(leaving, ["kind", "host"]).join(onward, ["kind", "target"], "left")
             .select("kind", "host", F.pmod(F.hash("target"), F.col("parts")).alias("part"), "target", "next_parts",
                     (F.lit(passed_on) * F.col("weight") / F.col("total")).alias("share"))
             .repartition("kind", "host", "part").checkpoint(eager=True))
    started = seeds.select("host", F.explode(F.create_map(F.lit("trust"), F.col("trust").cast("double"), F.lit("distrust"), F.col("distrust").cast("double")))
                           .alias("kind", "amount")).where("amount > 0")
    started = started.join(leaving.select("kind", "host", "parts"), ["kind", "host"], "left").checkpoint(eager=True)
    amounts = started
    for step in range(1, math.ceil(math.log(left) / math.log(passed_on)) + 1):
        sent = amounts.where("parts > 0").select("kind", "host", "amount", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        passed = (sent.join(steps, ["kind", "host", "part"])
                  .select("kind", F.col("target").alias("host"), (F.col("amount") * F.col("share")).alias("amount"), F.col("next_parts").alias("parts")))
        amounts = passed.unionByName(started).groupBy("kind", "host").agg(F.sum("amount").alias("amount"), F.max("parts").alias("parts"))
        if step % STEPS_AT_ONCE == 0:
            amounts = amounts.checkpoint(eager=True)
    return amounts.groupBy("host").agg(*[F.sum(F.when(F.col("kind") == kind, F.col("amount")).otherwise(0.0)).alias(kind) for kind in ("trust", "distrust")])


def judge(pages: DataFrame, rules: Sequence[Rule], id: str = "page_id", url: str = "url", html: str = "html", threshold: float = THRESHOLD) -> DataFrame:
    """Allow or block every page's address; one row for each input row.

    Returns the id, ``host`` and ``path`` (both empty for null and without
    ``://``), ``rule`` (the longest that fits, or null), ``verdict`` (the
    rule's, or else that of the host), and ``trust`` and ``distrust``, what
    reached the host, in pages that rules allow and block. Without a rule an
    address is blocked if more than ``threshold`` of both together is distrust.
    A host that nothing reached is allowed. Null pages have no links.
    """
    spark = pages.sparkSession
    address = F.col(url).cast("string")
    judged = pages.select(F.col(id).alias("id"), host(address).alias("host"), path(address).alias("path"), F.col(html).alias("html"))
    judged = judged.withColumn("rule", fitting(rules, F.col("host"), F.col("path")))
    seeds = judged.groupBy("host").agg(*[F.count(F.when(F.col("rule")["verdict"] == verdict, 1)).alias(name) for verdict, name in (("allow", "trust"), ("block", "distrust"))])
    # As a table the scores have a known size, so Spark sends them to all tasks only if they are small.
    scores = f"{work_dir(spark, 'host_trust')}/scores"
    propagate(seeds.where("host != ''"), host_links(judged)).write.parquet(scores)
    amounts = [F.coalesce(name, F.lit(0.0)).alias(name) for name in ("trust", "distrust")]
    bad = F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))
    return (judged.drop("html").join(spark.read.parquet(scores), "host", "left").select("id", "host", "path", "rule", *amounts)
            .select(F.col("id").alias(id), "host", "path", F.col("rule")["where"].alias("rule"),
                    F.coalesce(F.col("rule")["verdict"], F.when(bad, "block").otherwise("allow")).alias("verdict"), "trust", "distrust"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the address of every page by ``RULES`` and the links between hosts."""
    return judge(spark.read.parquet(f"{data_dir}/pages.parquet"), RULES)
