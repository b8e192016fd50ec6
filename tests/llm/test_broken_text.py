"""Test handling of invalid UTF-8, which Spark strings allow and crawled text often contains.

The texts are synthetic and deliberately corrupted. The credential in them is fake.
"""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, unhex

from docketry.llm.near_duplicates import cluster_near_duplicates
from docketry.llm.packing import pack_documents
from docketry.llm.queries import TOKENIZER_FILE
from docketry.llm.secret_scan import redact_secrets, scan_secrets
from docketry.llm.sharding import shuffle_into_shards
from docketry.llm.tokenizing import read_tokenizer
from docketry.llm.toxicity import TrainingConfig, fit_toxicity
from docketry.llm.url_filter import filter_urls
from tests.llm.corpus import documents, generate_text

REPLACEMENT_CHAR = "\ufffd"
TEXTS = [
    f"caf{REPLACEMENT_CHAR} token=made-up {generate_text(n // 2, 80)} end{n}"
    for n in range(4)
]


def inject_invalid_utf8(docs):
    invalid_byte = unhex(lit("FF")).cast("string")
    return docs.withColumn("text", replace("text", lit(REPLACEMENT_CHAR), invalid_byte))


def findings(docs):
    return scan_secrets(docs).select("doc_id", "secrets")


def classes(docs):
    return cluster_near_duplicates(docs).select("doc_id", "class_id")


def pieces(docs):
    return pack_documents(docs, read_tokenizer(TOKENIZER_FILE)).select("doc_id", "ids")


def scores(docs):
    labels_df = docs.selectExpr("doc_id", "int(doc_id < 2) AS toxic")
    return (
        fit_toxicity(docs, labels_df, TrainingConfig(trees=1))
        .score(docs)
        .select("doc_id", "score")
    )


def verdicts(docs):
    pages_df = docs.selectExpr(
        "doc_id", "concat('http://', text, '.org/', text) AS url"
    )
    rule_exprs = ("'org' AS host", "'/caf' AS path", "'block' AS verdict")
    return filter_urls(
        pages_df, docs.sparkSession.range(1).selectExpr(*rule_exprs)
    ).drop("url")


@pytest.mark.parametrize(
    "apply", [findings, redact_secrets, classes, pieces, scores, verdicts]
)
def test_invalid_utf8_is_treated_as_replacement_character(spark, apply):
    docs = documents(spark, TEXTS)
    assert sorted(apply(inject_invalid_utf8(docs)).collect()) == sorted(
        apply(docs).collect()
    )


def test_sharding_preserves_invalid_utf8_bytes(spark):
    docs = inject_invalid_utf8(documents(spark, TEXTS))
    before_df, after_df = (
        df.select(F.hex("text")) for df in (docs, shuffle_into_shards(docs, 2))
    )
    assert sorted(after_df.collect()) == sorted(before_df.collect())
