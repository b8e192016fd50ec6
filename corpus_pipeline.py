"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage and is materialized before the next one
starts. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from docketry.llm.mixing import mix_documents
from docketry.llm.near_duplicates import drop_near_duplicates
from docketry.llm.packing import pack_documents
from docketry.llm.quality import filter_by_quality
from docketry.llm.queries import TOKENIZER_FILE, read_table, with_checksums
from docketry.llm.secret_scan import redact_secrets
from docketry.llm.staging import stage
from docketry.llm.tokenizing import read_tokenizer


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop short, repetitive or boilerplate-heavy documents."""
    return _update_char_count(filter_by_quality(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest document id in each cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, including encoded ones, without dropping any documents."""
    return _update_char_count(redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and shuffle the result."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents in stored order, returning one row per chunk with its token ids."""
    return with_checksums(pack_documents(docs, read_tokenizer(TOKENIZER_FILE)))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", deduplicate),
    ("secret_scans", redact),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    df = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        df = stage(transform(spark, df, sf_dir))
    return df


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))
