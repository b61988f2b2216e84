"""URL filters: host and path rules, then a block list of any length.

The block list holds canonical URLs. A Bloom filter over it, cut into 64-bit
blocks, tells most URLs apart from it without a shuffle; only possible hits go
to the exact join, which removes the false ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blocks of the filter that travel together, and the most there may be: the
# filter never exceeds 8 MB. A longer list has more false hits, all removed.
GROUP = 1024
MAX_GROUPS = 1024
URLS_PER_BLOCK = 5
BITS_PER_URL = 4

# Query parameters that tell where a visitor came from, not what the page shows.
TRACKING = r"utm_[^=]*|ref|fbclid|gclid|sessionid"


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to a slash, question mark or hash, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for the URLs of a page; null if there is no ``://``.

    Drops the scheme, default ports, ``www.`` and ``m.``, index pages, closing
    slashes, fragments and tracking parameters; sorts the other parameters.
    """
    host = F.regexp_replace(F.regexp_replace(host_of(url), r":(80|443)$", ""), r"^(www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(/index\.html?)?/*$", "")
    query = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(f"^({TRACKING})(=|$)"))), "&")
    whole = F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(F.instr(url, "://") > 0, whole)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits; of equally long ones the first by name. Null if none does.

    All rules are tried on each URL: they are a policy of at most some hundred
    lines, longer lists belong in the block list.
    """
    if not rules:
        return F.lit(None).cast("struct<size:int,name:string,verdict:string>")
    fits = [F.when(((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path)),
                   F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("name"),
                            F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r.host + r.path))]
    return F.coalesce(*fits)


def _bits(url: Column) -> Column:
    """A few bits of a 64-bit word, chosen by the URL."""
    chosen = F.xxhash64(F.lit(1), url)
    word = F.lit(0).cast("long")
    for k in range(BITS_PER_URL):
        word = word.bitwiseOR(F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(chosen, 6 * k).bitwiseAND(F.lit(63)).cast("int")))
    return word


def bloom_filter(urls: DataFrame) -> tuple[DataFrame, int]:
    """Blocks of a Bloom filter over the column ``canon``, and their number.

    Rows hold ``part`` and ``words``, a map from block to 64 bits.
    """
    groups = min(MAX_GROUPS, urls.count() // (GROUP * URLS_PER_BLOCK) + 1)
    block = F.pmod(F.xxhash64("canon"), F.lit(groups * GROUP))
    words = urls.groupBy(block.alias("block")).agg(F.bit_or(_bits(F.col("canon"))).alias("word"))
    return (words.groupBy((F.col("block") % groups).alias("part"))
            .agg(F.map_from_entries(F.collect_list(F.struct("block", "word"))).alias("words"))), groups * GROUP


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Allow or block every page by its URL.

    ``pages`` has ``page_id`` and ``url``, ``listed`` a column ``url`` of
    blocked pages; other columns are ignored. Returns for each row of
    ``pages`` its ``host``, ``path``, the ``rule`` that decided or null, and
    the ``verdict``. Without a rule, pages on the list are blocked. A URL that
    is null or has no ``://`` has no host or path and is allowed.
    """
    listed = listed.select(canonical(F.col("url")).alias("canon")).where("canon IS NOT NULL").distinct()
    parts, blocks = bloom_filter(listed)
    groups = blocks // GROUP
    url = F.col("url")
    known = (pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), canonical(url).alias("canon"))
             .withColumn("r", matching_rule(F.col("host"), F.col("path"), rules))
             .withColumn("block", F.pmod(F.xxhash64("canon"), F.lit(blocks))))
    bits = _bits(F.col("canon"))
    word = F.coalesce(F.try_element_at("words", F.col("block")), F.lit(0).cast("long"))
    tried = (known.withColumn("part", F.col("block") % groups).join(F.broadcast(parts), "part", "left")
             .withColumn("possible", F.coalesce(
                 F.col("r").isNull() & F.col("canon").isNotNull() & (word.bitwiseAND(bits) == bits), F.lit(False)))
             .select("page_id", "host", "path", "canon", "r", "possible"))
    out = ["page_id", "host", "path", F.col("r.name").alias("rule")]
    passed = tried.where(~F.col("possible")).select(*out, F.coalesce("r.verdict", F.lit("allow")).alias("verdict"))
    hits = (tried.where("possible").join(listed.withColumn("listed", F.lit(True)), "canon", "left")
            .select(*out, F.when(F.col("listed"), "block").otherwise("allow").alias("verdict")))
    return passed.unionAll(hits)
