"""Mix sources to target weights using Pareto order sampling.

If a source's target is 2.3 times its size, each document gets two guaranteed copies. The remaining
0.3 is sampled without replacement: every document has an inclusion probability, documents are
ranked by the odds of a random draw divided by the odds of that probability, and the ranking is cut
off at a fixed size. Sizes are word counts and documents are never split, so the document at the
cutoff may be replaced by the next-ranked documents that fit.

Ranking runs on a narrow table and produces one row per source with its cutoff. Each document's
copy count can then be derived from that row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    greatest,
    isnull,
    least,
    lit,
    nanvl,
    regexp_count,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from docketry.llm.columns import (
    WORD_PATTERN,
    fingerprint,
    text_or_empty,
    uniform,
    unwrap_columns,
)
from docketry.llm.ordering import compute_balanced_ranges, with_exclusive_prefix_sum
from docketry.llm.staging import stage
from docketry.operators.combine import skew_join, top_per_key

_SOURCES_PER_RANGE = 1_000_000

# Number of documents, starting at the cutoff, considered for filling the remaining gap to a target.
_RUNNERS_UP = 256

# Word count at which a document's default preference is 0.5.
_HALF_PREFERENCE_WORDS = 200


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling options for a data mixture.

    Sources are sorted by code point, nulls last, and assigned ``weights`` round-robin. Their total
    target is ``share`` times the corpus word count. Each is capped at ``max_repeats`` times its
    size, with the excess redistributed to the others by weight. ``preference`` names a column with
    values between 0 and 1, such as a quality score, that raises a document's inclusion probability
    within its source. By default, longer documents are preferred.
    """

    weights: Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_repeats: int = 3
    preference: str | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.weights or min(self.weights) < 0 or self.share < 0:
            raise ValueError(
                "a mixture needs weights, and neither they nor its share be negative"
            )


def plan_mix(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return doc_id, source, size, source_size, target, copies and taken for each input row.

    ``size`` is the document's word count (0 for null text), and ``taken`` is ``size * copies``.
    Each source's total ``taken`` is within half a document of its ``target``. Rows with the same
    id, source and text are sampled together as one document of their combined size. A source with
    no words contributes nothing, and a null preference is treated as 0. Results are deterministic.
    """
    doc_stats = stage(docs.select("doc_id", *_build_sampling_columns(config)))
    return _with_copy_counts(
        doc_stats, _compute_cutoffs(doc_stats, config), config
    ).select(
        "doc_id",
        col("origin.source"),
        "size",
        "source_size",
        "target",
        "copies",
        (col("size") * col("copies")).alias("taken"),
    )


def mix_documents(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Repeat each row by its ``plan_mix`` copy count and shuffle into a seeded random order."""
    docs_with_stats = docs.select(
        struct("*").alias("row"), *_build_sampling_columns(config)
    )
    planned = _with_copy_counts(
        docs_with_stats,
        _compute_cutoffs(stage(docs_with_stats.drop("row")), config),
        config,
    )
    exploded = planned.selectExpr(
        "row", "key", "posexplode(array_repeat(0, copies)) AS (copy, _)"
    )
    with_sort_key = exploded.select(
        "row", xxhash64(lit(config.seed), "key", "copy").alias("draw")
    )
    return unwrap_columns(
        with_sort_key.repartition("draw").sortWithinPartitions("draw")
    )


def _build_sampling_columns(config: MixtureConfig) -> list[Column]:
    preference = (col(config.preference) if config.preference else lit(None)).cast(
        "double"
    )
    return [
        fingerprint("doc_id", "source", "text", preference).alias("key"),
        struct(col("source")).alias("origin"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        preference.alias("given"),
    ]


def _length_preference(config: MixtureConfig) -> Column:
    if config.preference:
        return least(greatest(nanvl("given", lit(0.0)), lit(0.0)), lit(1.0))
    return col("size") / (col("size") + _HALF_PREFERENCE_WORDS)


def _rank_documents(
    doc_stats: DataFrame, sources: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Join documents to sources, adding guaranteed copies (``certain``) and the Pareto ``rank``."""
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    fraction = rate - floor(rate)
    # Centering on the word-weighted mean keeps probabilities in (0, 1) and the total unbiased.
    inclusion_prob = fraction + fraction * (1 - fraction) * (
        _length_preference(config) - col("mean_preference")
    )
    draw = uniform(config.seed, "key")
    odds_for = draw * (1 - inclusion_prob)
    odds_against = (1 - draw) * inclusion_prob
    # The rank increases monotonically with the odds ratio but stays finite.
    rank = odds_for / (odds_for + odds_against)
    joined = skew_join(doc_stats, sources, ["origin"])
    return joined.withColumns({"certain": floor(rate), "rank": rank})


def _with_copy_counts(
    doc_stats: DataFrame, cutoffs: DataFrame, config: MixtureConfig
) -> DataFrame:
    is_before_cutoff = isnull("cut") | (struct("rank", "key") < col("cut"))
    is_sampled = is_before_cutoff | array_contains("closing", col("key"))
    copies = col("certain").cast("int") + is_sampled.cast("int")
    return _rank_documents(doc_stats, cutoffs, config).withColumn("copies", copies)


def _compute_cutoffs(doc_stats: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's target, rank cutoff (``cut``) and gap-filling keys (``closing``)."""
    targets = _compute_source_targets(doc_stats, config)
    sampling_units = doc_stats.groupBy("key", "origin", "size", "given").agg(
        F.sum("size").alias("words")
    )
    remaining_words = col("target") - col("certain") * col("source_size")
    block = floor(col("rank") * ceil(sqrt("documents")))
    ranked = stage(
        _rank_documents(sampling_units, targets, config).select(
            "origin",
            "rank",
            "key",
            "words",
            remaining_words.alias("wanted"),
            block.alias("block"),
        )
    )
    return stage(
        targets.join(
            _select_gap_fillers(_get_cutoff_candidates(ranked)), "origin", "left"
        )
    )


def _get_cutoff_candidates(ranked: DataFrame) -> DataFrame:
    """Return documents at and just past each cutoff, with the ``gap`` left by earlier ranks.

    Includes at least ``_RUNNERS_UP`` documents per source where available. Per-block totals locate
    the cutoff, so only the blocks near it are shuffled and sorted.
    """

    def exclusive_prefix_sum(
        value: Column, partition_by: list[str], order_by: list[str]
    ) -> Column:
        window = (
            Window.partitionBy(partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    units_past_cutoff = when(col("base") >= col("wanted"), col("units")).otherwise(0)
    cutoff_blocks = stage(
        ranked.groupBy("origin", "wanted", "block")
        .agg(F.sum("words").alias("words"), count("*").alias("units"))
        .withColumn("base", exclusive_prefix_sum(col("words"), ["origin"], ["block"]))
        .withColumn(
            "queued", exclusive_prefix_sum(units_past_cutoff, ["origin"], ["block"])
        )
        .filter(f"base + words >= wanted AND queued < {_RUNNERS_UP}")
        .select("origin", "block", "base")
    )
    preceding_words = col("base") + exclusive_prefix_sum(
        col("words"), ["origin", "block"], ["rank", "key"]
    )
    return (
        ranked.join(cutoff_blocks, ["origin", "block"])
        .withColumn("gap", col("wanted") - preceding_words)
        .filter("words > gap OR gap <= 0")
    )


def _select_gap_fillers(candidates: DataFrame) -> DataFrame:
    """Pick each source's cutoff document or the next that fit, whichever is closer to target."""
    candidate = struct("rank", "key", "gap", "words")
    candidates_by_source = (
        top_per_key(candidates, ["origin"], "rank, key", _RUNNERS_UP)
        .groupBy("origin")
        .agg(sort_array(collect_list(candidate)).alias("queue"))
    )
    cutoff_doc = col("queue")[0]

    def add_if_fits(acc: Column, doc: Column) -> Column:
        remaining = acc["left"] - doc["words"]
        keys = array_append(acc["keys"], doc["key"])
        fits = (remaining >= 0) & (doc["words"] > 0)
        return when(
            fits, struct(remaining.alias("left"), keys.alias("keys"))
        ).otherwise(acc)

    initial = struct(
        cutoff_doc["gap"].alias("left"), F.slice("queue.key", 1, 0).alias("keys")
    )
    filled = candidates_by_source.withColumn(
        "fill", aggregate("queue", initial, add_if_fits)
    )
    overshoot = cutoff_doc["words"] - cutoff_doc["gap"]
    cutoff_if_closer = when(overshoot < col("fill.left"), array(cutoff_doc["key"]))
    filler_keys = cutoff_if_closer.otherwise(col("fill.keys")).alias("closing")
    return filled.select(
        "origin", cutoff_doc.dropFields("gap", "words").alias("cut"), filler_keys
    )


def _compute_source_targets(doc_stats: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's word target. Sources are never collected, as there may be millions."""
    # Sum as decimals so the result does not depend on aggregation order.
    weighted_preference_sum = F.sum(
        (_length_preference(config) * col("size")).cast("decimal(24, 6)")
    )
    mean_preference = try_divide(weighted_preference_sum.cast("double"), F.sum("size"))
    sources = stage(
        doc_stats.groupBy("origin").agg(
            count("*").alias("documents"),
            F.sum("size").alias("source_size"),
            coalesce(mean_preference, lit(0.0)).alias("mean_preference"),
        )
    )
    with_sort_key = sources.withColumn(
        "name",
        coalesce(concat(lit("0"), col("origin.source").cast("string")), lit("1")),
    )
    ranges = compute_balanced_ranges(with_sort_key, "name", lit(1), _SOURCES_PER_RANGE)
    indexed = with_exclusive_prefix_sum(
        with_sort_key, lit(1), ranges.index("name"), ["name"]
    )
    weights = lit([float(weight) for weight in config.weights])
    weighted = stage(
        indexed.select(
            *sources.columns,
            weights[(col("before") % len(config.weights)).cast("int")].alias("weight"),
            (col("source_size") * config.max_repeats).alias("most"),
        )
    )
    words_per_weight = _solve_words_per_weight(weighted, config.share)
    return weighted.withColumn(
        "target", least(col("weight") * words_per_weight, col("most"))
    )


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Solve for the number of words per unit weight by water-filling.

    Increase it until capped and uncapped sources together supply ``share`` times the corpus word
    count, or no uncapped weight remains.
    """
    words_per_weight, num_capped = 0.0, -1
    while True:
        is_capped = col("most") < col("weight") * words_per_weight
        totals = sources.agg(
            count_if(is_capped).alias("filled"),
            F.sum("source_size").alias("words"),
            F.sum(when(is_capped, col("most")).otherwise(0)).alias("given"),
            F.sum(when(~is_capped, col("weight").cast("decimal(28, 12)"))).alias(
                "open_weight"
            ),
        ).first()
        if totals.filled <= num_capped or not totals.open_weight:
            return words_per_weight
        words_per_weight = (share * totals.words - totals.given) / float(
            totals.open_weight
        )
        num_capped = totals.filled
