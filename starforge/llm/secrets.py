"""Secrets in texts, told from widely copied examples by who holds them.

A credential that one owner's repositories hold may be live; the same string in
the hands of many owners is documentation. Candidates are found by pattern,
then each value's repositories and owners are counted over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
# Mixed letters and digits without a telling name: a secret only if few own it.
MIXED = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9a-z+/_-]*[A-Z])(?=[0-9A-Z+/_-]*[a-z])"
         r"[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])")

KINDS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "mixed": MIXED}
MIN_ASSIGNED = 8


def _matches(text: Column, kind: str, rank: int) -> Column:
    """All matches of a kind, each with the number of characters since the one before."""
    pattern = F.lit(KINDS[kind])
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    value = (lambda m: F.regexp_extract(m, f"^{ASSIGN}$", 2)) if kind == "assign" else (lambda m: m)
    listed = F.transform(F.arrays_zip(found.alias("m"), F.split(text, KINDS[kind]).alias("gap")), lambda z, i: F.struct(
        F.lit(rank).alias("rank"), i.alias("i"), F.length(z["gap"]).cast("long").alias("gap"),
        F.length(z["m"]).cast("long").alias("size"), value(z["m"]).alias("value")))
    # The text after the last match has a gap and no match.
    return F.when(F.regexp_like(text, pattern), F.slice(listed, F.lit(1), F.size(found)))


def find_secrets(docs: DataFrame, owner: str = "owner", repository: str = "repository",
                 max_owners: int = 2) -> DataFrame:
    """All secrets of each document with their places and holders.

    Takes ``doc_id``, ``text`` and the two named columns; others are ignored.
    Returns one row per document: ``doc_id`` and ``secrets``, an array of
    ``kind``, ``start``, ``end`` (code points, end exclusive), ``value``,
    ``repositories``, ``owners`` and ``live``, by place. Patterns of named and
    fixed formats always count, mixed strings only if ``live``, that is, at
    most ``max_owners`` owners hold them. A null owner or repository is one of
    its own. A null text has no secrets; repeated rows count once, and
    different texts under one id have a row each.
    """
    found = [_matches(F.col("text"), kind, rank) for rank, kind in enumerate(KINDS)]
    cells = F.flatten(F.array_compact(F.array(*found)))
    rows = docs.select("doc_id", F.xxhash64("text").alias("print"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                       F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                       F.explode_outer(cells).alias("c"))
    rows = rows.select("doc_id", "print", "owner", "repository", "c.*").dropDuplicates(["doc_id", "print", "rank", "i"])
    holders = (rows.where("value IS NOT NULL").groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
               .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
               .groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners")))
    place = "PARTITION BY doc_id, print, rank ORDER BY i"
    placed = rows.withColumn("end", F.expr(f"sum(gap + size) OVER ({place})"))
    held = placed.join(holders, "value", "left").withColumn("live", F.col("owners") <= max_owners)
    mixed = list(KINDS).index("mixed")
    counts = (F.col("rank") != mixed) | F.col("live")
    counts &= (F.col("rank") != 0) | (F.length("value") >= MIN_ASSIGNED)
    secret = F.when(counts, F.struct(
        (F.col("end") - F.col("size")).alias("start"), "rank", F.element_at(F.array(*map(F.lit, KINDS)), F.col("rank") + 1).alias("kind"),
        "end", "value", "repositories", "owners", "live"))
    return (held.groupBy("doc_id", "print").agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
            .select("doc_id", F.transform("secrets", lambda s: F.struct(
                *(s[c].alias(c) for c in ("kind", "start", "end", "value", "repositories", "owners", "live")))).alias("secrets")))


def _spans(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts by kind, places, and how many look live.

    A document's source is the owner, its sections by language the repositories.
    """
    from starforge.sources.tables import read_table

    docs = read_table(spark, data_dir, "documents").withColumn("section", F.concat_ws("/", "source", "lang"))
    found = find_secrets(docs, "source", "section")

    def count(wanted):
        return F.size(F.filter("secrets", wanted)).cast("long")

    def is_kind(kind):
        return lambda s: s["kind"] == kind

    return found.select(
        "doc_id", *(count(is_kind(k)).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(_spans(F.filter("secrets", lambda s: s["kind"] != "mixed")), 256).alias("base_sha256"),
        _spans(F.col("secrets")).alias("spans"), count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: ~s["live"]).alias("n_copied"))
