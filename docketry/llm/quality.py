"""Quality filtering: per-document text metrics and per-host boilerplate removal.

Only built-in Spark expressions are used. Lines are counted by host and hash, then joined back on
those keys to find each text's boilerplate line positions. A final pass removes the lines at those
positions, so texts are shuffled only if the positions are too large to broadcast.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from docketry.llm.columns import (
    WORD_PATTERN,
    bind,
    fingerprint,
    text_or_empty,
    unwrap_columns,
    wrap_columns,
)
from docketry.llm.ordering import search_sorted
from docketry.llm.staging import Workspace, stage
from docketry.operators.combine import skew_join, filter_without_pushdown

SYMBOL_PATTERN = r"[#*$%&|<>]"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 3
_LINE = ["host", "line"]
_TEXT = ["host", "digest"]


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    A line is boilerplate for a host if it appears in more than ``max_line_documents`` of that
    host's documents, regardless of the host's size. To avoid flagging an entire duplicated text as
    boilerplate, exact duplicates count as one document. So do the line's representative text and
    its near duplicates: texts that match it by at least ``near_copy_percent`` in both length and
    word bigrams.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_removed_percent: int = 50
    near_copy_percent: int = 80


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Add quality metrics, boilerplate-free text and a pass/fail flag to every row of ``docs``.

    Adds the ``METRIC_COLUMNS`` for the original text, ``base_failed`` (too short or too
    repetitive), ``n_removed_lines``, ``removed_chars``, ``clean_text`` and ``kept``, which is false
    if the base rules fail or too much of the text was boilerplate.

    Null text gets the metrics of an empty string and stays null. Documents without a host are
    grouped as one host. Duplicate rows all get the same result, and no id column is required.
    """
    evaluated = _apply_quality_rules(docs, rules, host_col)
    return unwrap_columns(
        evaluated, **{name: col(name) for name in evaluated.columns if name != "row"}
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with the input columns and cleaned text."""
    return unwrap_columns(
        filter_without_pushdown(_apply_quality_rules(docs, rules, host_col), "kept"),
        text=col("clean_text"),
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the ``METRIC_COLUMNS`` for ``text``.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts words covered by trigrams that occur more than once in the text.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    num_duplicate_lines = bind(lines, lambda arr: size(arr) - size(array_distinct(arr)))

    def build_metrics(words: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            num_duplicate_lines,
            _repeated_words(words),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    return bind(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_metrics)


def normalise_line(line: Column) -> Column:
    """Lowercase, collapse whitespace and replace numbers with 0 to ignore page numbers and dates."""
    masked = regexp_replace(lower(line), "[0-9]+", "0")
    return trim(regexp_replace(masked, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, host_col: str
) -> DataFrame:
    keyed_docs = wrap_columns(
        docs,
        host=fingerprint(host_col)["high"],
        digest=unhex(substring(sha2(text_or_empty(), 256), 1, 32)),
        size=length(text_or_empty()).cast("long"),
    )
    with_metrics = keyed_docs.withColumn(
        "figures", compute_text_metrics(text_or_empty("row.text"))
    )
    cleaned = with_metrics.join(
        _find_boilerplate_lines(keyed_docs, rules), _TEXT, "left"
    ).select(
        "row",
        "size",
        "figures.*",
        coalesce(array_size("places"), lit(0)).cast("long").alias("n_removed_lines"),
        coalesce("chars", lit(0)).alias("removed_chars"),
        _remove_lines(col("row.text"), col("places")).alias("clean_text"),
    )
    num_words = col("n_words")
    num_repeated = col("n_repeat_words")
    base_failed = (num_words < rules.min_words) | (
        100 * num_repeated > rules.max_repeat_percent * num_words
    )
    boilerplate_failed = 100 * col("removed_chars") > rules.max_removed_percent * col(
        "size"
    )
    flags = {"base_failed": base_failed, "kept": ~base_failed & ~boilerplate_failed}
    return cleaned.withColumns(flags).drop("size")


def _find_boilerplate_lines(keyed_docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return sorted boilerplate line positions (``places``) and total ``chars`` per affected text."""
    exploded = keyed_docs.select(
        *_TEXT, "size", posexplode(split("row.text", "\n")).alias("place", "line")
    )
    hashed = exploded.filter(col("line").rlike(WORD_PATTERN)).withColumns(
        {"chars": length("line"), "line": xxhash64(normalise_line(col("line")))}
    )
    with Workspace(keyed_docs.sparkSession) as work:
        lines = work.table(hashed)
        doc_counts = lines.groupBy(_LINE).agg(count_distinct("digest").alias("holding"))
        frequent_lines = doc_counts.filter(col("holding") > rules.max_line_documents)
        candidate_lines = work.table(skew_join(lines, frequent_lines, _LINE).distinct())
        near_duplicate_lines = _find_near_duplicate_lines(
            keyed_docs, candidate_lines, rules, work
        )
        return stage(
            skew_join(candidate_lines, near_duplicate_lines, _LINE, "left_anti")
            .groupBy(_TEXT)
            .agg(
                sort_array(collect_list("place")).alias("places"),
                F.sum("chars").alias("chars"),
            )
        )


def _find_near_duplicate_lines(
    keyed_docs: DataFrame,
    candidate_lines: DataFrame,
    rules: QualityRules,
    work: Workspace,
) -> DataFrame:
    """Return the candidate lines that are frequent only because a text has near duplicates.

    A length filter resolves most lines. Bigrams are compared only where they can change the result.
    """

    def meets_threshold(overlap: Column, *sizes: Column | str) -> Column:
        return 100 * overlap.cast("long") >= rules.near_copy_percent * greatest(
            *sizes
        ).cast("long")

    def find_rare_after_dedup(duplicates: DataFrame) -> DataFrame:
        is_rare = col("holding") - col("count") <= rules.max_line_documents
        return (
            duplicates.groupBy(*_LINE, "holding").count().filter(is_rare).select(_LINE)
        )

    length_matches = work.table(
        _with_representative_texts(candidate_lines)
        .filter(col("digest") != col("pivot.digest"))
        .filter(meets_threshold(least("size", "pivot.size"), "size", "pivot.size"))
        .select(*_LINE, "holding", "digest", col("pivot.digest").alias("pivot"))
        .distinct()
    )
    to_verify = work.table(
        skew_join(
            length_matches, find_rare_after_dedup(length_matches), _LINE, "left_semi"
        )
    )
    required_digests = to_verify.select(
        explode(array("digest", "pivot")).alias("digest")
    ).distinct()
    bigrams = work.table(
        keyed_docs.join(required_digests, "digest", "left_semi")
        .select("digest", "row.text")
        .distinct()
        .select("digest", _bigram_hashes(col("text")).alias("own"))
    )
    pair_cols = ["digest", "pivot"]
    pairs = skew_join(to_verify.select(pair_cols).distinct(), bigrams, ["digest"])
    pairs = skew_join(pairs, bigrams.toDF("pivot", "other"), ["pivot"])
    num_shared = size(array_intersect("own", "other"))
    near_duplicates = pairs.filter(
        meets_threshold(num_shared, size("own"), size("other"))
    ).select(pair_cols)
    return find_rare_after_dedup(
        skew_join(to_verify, near_duplicates, pair_cols, "left_semi")
    )


def _with_representative_texts(candidate_lines: DataFrame) -> DataFrame:
    """Add each line's ``pivot``: the text maximising frequent-line length minus remaining length."""
    scores = candidate_lines.groupBy(_TEXT).agg(
        (F.max("size") - 2 * F.sum("chars")).alias("oddness")
    )
    pivot = F.min(struct("oddness", "digest", "size")).alias("pivot")
    pivots = skew_join(candidate_lines, scores, _TEXT).groupBy(_LINE).agg(pivot)
    return skew_join(candidate_lines, pivots, _LINE)


def _bigram_hashes(text: Column) -> Column:
    """Return the distinct hashes of normalised word bigrams; the last word is also hashed alone."""

    def hash_bigrams(words: Column) -> Column:
        return transform(words, lambda word, i: xxhash64(word, get(words, i + 1)))

    return array_distinct(bind(split(normalise_line(text), " "), hash_bigrams))


def _remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at the sorted ``positions``; a null array leaves the text unchanged."""

    def should_keep(_: Column, position: Column) -> Column:
        return ~position.eqNullSafe(
            get(positions, search_sorted(positions, position) - 1)
        )

    cleaned = array_join(F.filter(split(text, "\n"), should_keep), "\n")
    return when(positions.isNull(), text).otherwise(cleaned)


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted by hash, which is cheap, and their words are compared only if hashes collide.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, _WINDOW_WORDS)),
        ]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(start)).cast("long"), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def get_word_positions(ngram: Column) -> Column:
        return sequence(ngram["start"], ngram["start"] + _WINDOW_WORDS - 1)

    start_words = F.slice(words, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0)))
    collisions = _filter_duplicate_keys(
        transform(start_words, pack_hash_and_start), lambda x: shiftright(x, 32)
    )
    repeated = _filter_duplicate_keys(
        transform(collisions, unpack_ngram), lambda ngram: ngram["words"]
    )
    return size(array_distinct(flatten(transform(repeated, get_word_positions))))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep items whose key occurs more than once. Sorting the items must also sort their keys."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, has_duplicate_key)

    return bind(sort_array(items), keep_duplicates)
