"""Named queries that run the corpus operators on a directory of tables and return compact results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from docketry.llm.columns import text_or_empty
from docketry.llm.mixing import plan_mix
from docketry.llm.near_duplicates import cluster_near_duplicates
from docketry.llm.packing import range_partition_by_id, pack_documents
from docketry.llm.quality import METRIC_COLUMNS, evaluate_quality
from docketry.llm.repeats import remove_repeats
from docketry.llm.secret_scan import SECRET_KINDS, scan_secrets
from docketry.llm.sharding import shuffle_into_shards, write_shards
from docketry.llm.tokenizing import read_tokenizer
from docketry.llm.top_k import top_k_search
from docketry.llm.toxicity import fit_toxicity
from docketry.llm.url_filter import ALLOW, BLOCK, filter_urls
from docketry.sources.scratch import new_scratch_path
from docketry.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a Parquet table from ``location``: documents, labels, embeddings or pages."""
    return spark.read.parquet(table_path(location, name))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels for evaluation."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    model = fit_toxicity(
        docs, read_table(spark, location, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 5 matches by inner product for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, location, "embeddings")
    return top_k_search(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext findings, plus all secret spans."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    def count_by_kind(kind: str) -> Column:
        return (
            size(F.filter(plaintext_findings, lambda f: f["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_findings = F.filter("secrets", lambda finding: size(finding["via"]) == 0)
    return scan_secrets(read_table(spark, location, "documents")).select(
        "doc_id",
        *map(count_by_kind, SECRET_KINDS),
        sha2(format_spans(plaintext_findings), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(plaintext_findings)).cast("long").alias("n_encoded"),
    )


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, labelled by its minimum id."""
    docs = read_table(spark, location, "documents")
    return cluster_near_duplicates(docs).select("doc_id", "class_id")


def packed_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Pack documents in id order and return the position of each document piece."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return with_checksums(
        pack_documents(range_partition_by_id(docs), read_tokenizer(TOKENIZER_FILE))
    ).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece."""
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_number",
        "ids",
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of words sampled from each document with source weights 5, 2 and 1."""
    plan = plan_mix(read_table(spark, location, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_bytes(spark: SparkSession, location: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document counts and a digest of the rest."""
    size_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeats(
        read_table(spark, location, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        size_bytes.alias("n_bytes"),
        (size_bytes - length("kept_bytes")).alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shuffled_shards(
    spark: SparkSession, location: str, output_path: str | None = None
) -> DataFrame:
    """Write documents to eight shuffled shards with equal row counts and return the assignments."""
    sharded = shuffle_into_shards(read_table(spark, location, "documents"), shards=8)
    return write_shards(
        sharded, output_path or new_scratch_path(spark, "shards")
    ).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Allow or block each page using the longest rule in ``URL_RULES`` that matches its URL."""
    rule_structs = (struct(*map(lit, rule)) for rule in URL_RULES)
    rules = (
        spark.range(1)
        .select(inline(array(*rule_structs)))
        .toDF("host", "path", "verdict")
    )
    pages = read_table(spark, location, "pages").select("page_id", "url")
    return filter_urls(pages, rules).drop("url")


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes after boilerplate removal."""
    return evaluate_quality(read_table(spark, location, "documents")).select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "removed_chars",
    )
