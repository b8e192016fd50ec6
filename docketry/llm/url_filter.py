"""Allow and block rules for URLs, matched by a sort-merge range join.

With domain labels reversed, a host and all its subdomains share a prefix, so each rule covers a
key interval, and any two intervals are nested or disjoint. Pages and rules are sorted together,
and a single sweep tracks the open intervals on a stack. Neither side is broadcast, so the rules
can be a large table.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lit,
    regexp_extract,
    reverse,
    sequence,
    split,
    substring,
    translate,
)

from docketry.llm.columns import (
    row_fingerprint,
    text_or_empty,
    unwrap_columns,
    wrap_columns,
)
from docketry.llm.ordering import compute_balanced_ranges, to_sortable_hex
from docketry.operators.combine import union_all

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_PAGES_PER_RANGE = 500_000

# Range partitioning uses a key prefix of this length to bound the sample. Matching uses full keys.
_RANGE_KEY_CHARS = 96


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return all ``pages`` with their URL's ``host``, ``path``, matching ``rule`` and ``verdict``.

    ``rules`` has the columns host, path and verdict. A rule matches its host and all subdomains
    if the URL path starts with the rule's path. The longest match (host plus path) wins; ties go
    to the longer host, then to a block rule. If no rule matches, the verdict is ``default``.

    A URL that is null or has no ``://`` has an empty host and path. A rule without a path matches
    every path, and one without a host or verdict is ignored. Duplicate rows are preserved.
    """
    url = text_or_empty("url")
    host = _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1))
    keyed_pages = wrap_columns(
        pages,
        host=host,
        path=regexp_extract(url, _HOST_AND_PATH, 2),
        key=_host_key(host),
        # Salt the key to spread a skewed host across several ranges.
        place=_build_range_key(
            _host_key(host), to_sortable_hex(row_fingerprint(pages)["high"])
        ),
    )
    shuffle_partitions = int(
        pages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    ranges = compute_balanced_ranges(
        keyed_pages, "place", lit(1), _PAGES_PER_RANGE, at_least=shuffle_partitions
    )

    rule_host = _lower_ascii(col("host"))
    rule_intervals = rules.dropna(subset=["host", "verdict"]).select(
        rule_host.alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
        _host_key(rule_host).alias("key"),
        _build_range_key(_host_key(rule_host), lit("")).alias("first"),
        _build_range_key(
            _host_key(rule_host), lit(chr(0x10FFFF) * _RANGE_KEY_CHARS)
        ).alias("last"),
    )
    overlapping_ranges = explode(sequence(ranges.index("first"), ranges.index("last")))
    merged = (
        union_all(
            [
                keyed_pages.withColumn("range", ranges.index("place")).drop("place"),
                rule_intervals.withColumn("range", overlapping_ranges).drop(
                    "first", "last"
                ),
            ]
        )
        .repartitionById(len(ranges), "range")
        .sortWithinPartitions("key", isnull("verdict"))
        .select("row", "host", "path", "verdict", "key")
    )
    match_results = merged.mapInArrow(
        _match_url_rules, merged.withColumnRenamed("key", "rule").schema.toNullable()
    )
    return unwrap_columns(
        match_results,
        host=col("host"),
        path=col("path"),
        rule=col("rule"),
        verdict=coalesce("verdict", lit(default)),
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, _LETTERS.upper(), _LETTERS)


def _host_key(host: Column) -> Column:
    """``www.example.org`` becomes ``org.example.www.``; the last dot keeps labels whole."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _build_range_key(key: Column, suffix: Column) -> Column:
    return concat(substring(key, 1, _RANGE_KEY_CHARS), suffix)


@dataclass
class _HostRules:
    """The rules for one host's key interval, indexed by path prefix."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != BLOCK:
            self.verdicts[path] = verdict
        self.lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        prefixes = (path[:length] for length in self.lengths)
        return (
            (self.host + p, self.verdicts[p]) for p in prefixes if p in self.verdicts
        )


def _match_url_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match pages to rules. Rules (rows with a verdict) must precede pages with the same key."""
    rule_stack: list[_HostRules] = []
    for batch in batches:
        best_matches = []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns):
            while rule_stack and not key.startswith(rule_stack[-1].key):
                rule_stack.pop()
            if verdict is None:
                matches = (
                    match
                    for rules in reversed(rule_stack)
                    for match in rules.fitting(path)
                )
                best_matches.append(
                    max(matches, key=lambda match: len(match[0]), default=(None, None))
                )
                continue
            if not rule_stack or rule_stack[-1].key != key:
                rule_stack.append(_HostRules(key, host))
            rule_stack[-1].add(path, verdict)
        yield (
            batch.filter(batch["verdict"].is_null())
            .select(["row", "host", "path"])
            .append_column(
                "verdict",
                pa.array([verdict for _, verdict in best_matches], pa.string()),
            )
            .append_column(
                "rule", pa.array([rule for rule, _ in best_matches], pa.string())
            )
        )
