"""URL filters: a cascade of Bloom filters that answers set membership exactly.

The first filter encodes the listed keys. Some other keys of the corpus pass it by chance;
the second filter encodes those, the third the listed keys that pass the second, and so on
until no key is mistaken. Because the levels are built over every key the corpus can ask
for, the answer is exact, and urls are judged without a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstats.llm.bloom import BloomFilter, bloom_filter, passes
from roadstats.session import stored

#: Each level holds a small share of the one before it, so a cascade ends long before this.
MAX_LEVELS = 64


@dataclass(frozen=True)
class UrlRule:
    """Urls of `host` and its subdomains whose path starts with `path` are allowed or blocked."""

    host: str
    path: str
    verdict: str

    @property
    def key(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)

#: Words that mark a host as one of adverts, adult content, gambling, pills or spam. They count as
#: whole parts of its name only, since many harmless names contain them (roads, alphabets, spills).
JUNK_HOST_PARTS = ("ads", "adserver", "adult", "bet", "bets", "betting", "escorts", "gambling", "pills", "poker", "sex", "slots", "spam")
#: Words that do so wherever they stand in the name.
JUNK_HOST_WORDS = ("casino", "porn", "viagra", "xxx")


def host_of(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def is_junk_host(host: Column) -> Column:
    """Whether a host's name carries one of the words for junk."""
    return host.rlike(rf"\b({'|'.join(JUNK_HOST_PARTS)})\b|{'|'.join(JUNK_HOST_WORDS)}")


def _suffixes(host: Column) -> Column:
    """The host and each domain above it, longest first."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def rule_keys(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """Every key (domain plus start of the path) under which a rule could list the url,
    longest first; an empty host has none."""
    lengths = sorted({len(r.path) for r in rules}, reverse=True)
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]), lambda p: p.isNotNull())
    keys = F.flatten(F.transform(_suffixes(host), lambda s: F.transform(starts, lambda p: F.concat(s, p))))
    longest_first = F.transform(F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("k")))), lambda x: x["k"])
    return F.when(host != "", longest_first).otherwise(F.array().cast("array<string>"))


class Cascade:
    """Filters for listed keys and for mistaken keys in turn."""

    def __init__(self, levels: list[BloomFilter]):
        self.levels = levels

    def listed(self, hashes: np.ndarray) -> np.ndarray:
        """Exact membership of keys from the universe that the cascade was built over."""
        out = np.full(len(hashes), len(self.levels) % 2 == 1)
        live = np.arange(len(hashes))
        for i, level in enumerate(self.levels):
            passed = level.holds(hashes[live])
            out[live[~passed]] = i % 2 == 1
            live = live[passed]
        return out


def build_cascade(universe: DataFrame, bits_per_key: int = 10) -> Cascade:
    """A cascade for `universe`, rows of (hash, listed) for every key that will be asked."""
    levels: list[BloomFilter] = []
    encoded, others = universe.where("listed"), universe.where("not listed")
    while count := encoded.count():
        if len(levels) == MAX_LEVELS:
            raise ValueError("a listed key and another one have the same hash")
        level = bloom_filter(encoded, count, len(levels), bits_per_key)
        levels.append(level)
        encoded, others = others.where(passes(level)("hash")), encoded
    return Cascade(levels)


def _decide(batch: pa.RecordBatch, blocked: Cascade, allowed: Cascade) -> pa.RecordBatch:
    """Turn the last column, a url's rule keys (longest first) with their hashes and those of
    its domains, into the first listed key and the verdict."""
    asked = batch.column(batch.num_columns - 1)
    host, path, keys, hashes, domains = asked.flatten()
    flat = hashes.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    block = blocked.listed(flat)
    listed = np.flatnonzero(block | allowed.listed(flat))
    ends = np.cumsum(hashes.value_lengths().to_numpy(zero_copy_only=False))
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    first = np.append(listed, len(flat))[np.searchsorted(listed, starts)]
    found = first < ends
    rule = keys.flatten().take(pa.array(first, mask=~found))
    of_domains = blocked.listed(domains.flatten().to_numpy(zero_copy_only=False).view(np.uint64))
    listed_before = np.append(0, np.cumsum(of_domains))
    ends = np.cumsum(domains.value_lengths().to_numpy(zero_copy_only=False))
    on_list = np.diff(np.append(0, listed_before[ends])) > 0
    is_blocked = np.where(found, np.append(block, False)[first], on_list)
    verdict = pa.array(np.where(is_blocked, "block", "allow").tolist(), pa.string())
    judged = pa.StructArray.from_arrays([host, path, rule, verdict], ["host", "path", "rule", "verdict"])
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], judged], batch.schema.names)


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, blocked_hosts: DataFrame | None = None) -> DataFrame:
    """`pages` with a struct column `judged`: host, path, rule, verdict.

    The longest rule that fits decides. Where none fits, a url is blocked if its host's name
    carries a word for junk (`is_junk_host`), or if the host or a domain above it is in the
    column `host` of `blocked_hosts`; any other is allowed. The list can have any length up to
    that of the largest Bloom filter; its nulls, repeated rows and upper case do no harm. A url
    that is null or has no `://` has an empty host and path and is allowed. Repeated pages are
    judged alike, each in a row of its own. Any column named `judged` is replaced.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    verdicts = {r.key: r.verdict for r in rules}
    asked = pages.select(host.alias("host"), path.alias("path")).distinct()
    candidates = asked.select(F.explode(rule_keys(F.col("host"), F.col("path"), rules)).alias("key"), F.lit("rule").alias("kind"), F.lit(False).alias("junk"))
    hosts = asked.select(F.explode(_suffixes(F.col("host"))).alias("key")).where("key != ''").distinct()
    hosts = hosts.select("key", F.lit("host").alias("kind"), is_junk_host(F.col("key")).alias("junk"))
    if blocked_hosts is not None:
        names = blocked_hosts.select(F.lower(F.trim("host")).alias("key"), F.lit(True).alias("on_list")).distinct()
        hosts = hosts.join(names, "key", "left").select("key", "kind", (F.col("junk") | F.col("on_list").isNotNull()).alias("junk"))
    universe = stored(candidates.distinct().unionByName(hosts).withColumn("hash", F.xxhash64("kind", "key")))

    def rule_with(verdict: str) -> Column:
        return (F.col("kind") == "rule") & F.col("key").isin([k for k, v in verdicts.items() if v == verdict])

    blocked, allowed = (
        build_cascade(universe.select("hash", listed.alias("listed"))) for listed in (rule_with("block") | F.col("junk"), rule_with("allow"))
    )
    keys = rule_keys(host, path, rules)
    hashes = F.transform(keys, lambda k: F.xxhash64(F.lit("rule"), k))
    domains = F.transform(F.filter(_suffixes(host), lambda s: s != ""), lambda s: F.xxhash64(F.lit("host"), s))
    parts = F.struct(host.alias("host"), path.alias("path"), keys.alias("keys"), hashes.alias("hashes"), domains.alias("domains"))
    rest = pages.drop("judged")
    out = T.StructType([*rest.schema.fields, T.StructField("judged", T.StructType.fromDDL("host string, path string, rule string, verdict string"))])
    return rest.withColumn("judged", parts).mapInArrow(lambda batches: (_decide(b, blocked, allowed) for b in batches if b.num_rows), out)


def url_report(pages: DataFrame) -> DataFrame:
    """One row per page: host, path, the rule that decided (null if none) and the verdict."""
    return judge_urls(pages.select("page_id", "url")).select("page_id", "judged.*")
