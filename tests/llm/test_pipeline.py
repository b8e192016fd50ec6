import numpy as np
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from docketry.llm.queries import TOKENIZER_FILE
from docketry.llm.staging import stage
from docketry.llm.tokenizing import read_tokenizer
from tests.llm import corpus
from tests.llm.corpus import documents, replace_random_words, generate_text


def test_each_stage_produces_expected_output(spark):
    rows = [
        (n, f"{generate_text(n, 200)}\nAll rights reserved.", "web") for n in range(10)
    ]
    rows += [
        (10, replace_random_words(generate_text(3, 200), 1, 1), "web"),
        (11, "too short", "web"),
    ]
    # The password is a fake test value.
    rows += [
        (12, f"{generate_text(12, 200)} password=made-up-value", "web"),
        *corpus.make_edge_case_rows(),
    ]
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs = corpus.with_conflicting_columns(docs)

    stage_dfs = [docs]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    filtered, deduplicated, redacted, mixed, segments = (
        df.collect() for df in stage_dfs[1:]
    )

    assert {row.doc_id for row in filtered} == {*range(11), 12, None, 9005, 9006, 9007}
    assert not any("All rights" in row.text for row in filtered)
    assert len(deduplicated) == len(filtered) - 2 and 10 not in {
        row.doc_id for row in deduplicated
    }
    assert [row.text for row in redacted if row.doc_id == 12] == [
        f"{generate_text(12, 200)} [SECRET]"
    ]
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert sum(row.doc_id == 12 for row in mixed) == 3

    token_ids_by_doc = {}
    for segment in sorted(segments, key=lambda segment: segment.start):
        token_ids_by_doc.setdefault(segment.doc_number, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER_FILE))
    decoded = [
        tokenizer.decode(token_ids[:-1]) for token_ids in token_ids_by_doc.values()
    ]
    assert sorted(decoded) == sorted(row.text for row in mixed)


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
