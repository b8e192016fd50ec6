import re

import pyarrow.parquet as pq

from docketry.llm import queries
from docketry.llm.quality import (
    METRIC_COLUMNS,
    SYMBOL_PATTERN,
    evaluate_quality,
    filter_by_quality,
)
from docketry.llm.sql_statements import QUALITY_VERDICTS_SQL
from tests.llm import corpus
from tests.llm.corpus import documents, replace_random_words, generate_text
from tests.support import assert_same_rows


def test_metrics_for_handcrafted_and_edge_case_texts(spark):
    texts = ["a b c d a b c", "#x é🙂\n\n \n#x é🙂\n#x é🙂 \n \n", "w " * 40_000, "a b"]
    docs = documents(
        spark,
        [
            *texts,
            generate_text(1, 49),
            generate_text(2, 50),
            *corpus.make_edge_case_rows(),
        ],
    )
    verdicts = evaluate_quality(
        corpus.with_conflicting_columns(docs, "kept", "n_words")
    ).toArrow()
    assert_same_rows(
        verdicts, corpus.run_sql(QUALITY_VERDICTS_SQL, documents=docs.toArrow())
    )
    corpus.assert_conflicting_columns_preserved(verdicts.to_pylist())
    rows = {row["doc_id"]: row for row in verdicts.to_pylist()}
    assert [
        tuple(rows[n][name] for name in METRIC_COLUMNS) for n in (0, 1, 2, 3, 9001)
    ] == [
        (7, 7, 0, 0, 6),
        (6, 12, 3, 1, 6),
        (40_000, 40_000, 0, 0, 40_000),
        (2, 2, 0, 0, 0),
        (0, 0, 0, 0, 0),
    ]
    assert [rows[n]["kept"] for n in (2, 4, 5, 9001, 9005)] == [
        False,
        False,
        True,
        False,
        True,
    ]
    assert rows[9001]["clean_text"] is None


def test_removes_boilerplate_lines_per_host(spark):
    banner = generate_text(0, 70).replace("\n", " ")
    rows = [
        (n, f"{generate_text(n, 90)}\n\nPage {n}  of 20\n{banner}", "shop")
        for n in range(1, 7)
    ]
    rows += [(10, f"{banner}\n{generate_text(10, 20)}\n PAGE 3 OF 9", "shop")]
    rows += [(n, f"{generate_text(n, 90)}\n{banner}", "blog") for n in range(20, 25)]
    rows += [(n, f"Home\n{generate_text(n, 90)}\nHome", None) for n in range(30, 36)]
    rows += [(n, generate_text(40, 90), "shop") for n in range(40, 60)]
    filtered_df = filter_by_quality(documents(spark, rows))
    assert filtered_df.columns == ["doc_id", "text", "source"]
    assert "hashpartitioning" not in corpus.get_executed_plan(filtered_df)
    assert corpus.get_executed_plan(filtered_df).count(SYMBOL_PATTERN) == 1
    assert {row.doc_id: row.text for row in filtered_df.collect()} == {
        **{n: f"{generate_text(n, 90)}\n" for n in range(1, 7)},
        **{n: f"{generate_text(n, 90)}\n{banner}" for n in range(20, 25)},
        **{n: generate_text(n, 90) for n in range(30, 36)},
        **{n: generate_text(40, 90) for n in range(40, 60)},
    }


def test_removes_rare_footer_on_large_host(spark):
    footer = generate_text(-5000, 60).replace("\n", " ")
    bodies = [generate_text(n, 80) for n in range(4000)]
    texts = [body if n % 200 else f"{body}\n{footer}" for n, body in enumerate(bodies)]
    rows = (
        evaluate_quality(documents(spark, [*texts, f"Moved\n{footer}"]))
        .orderBy("doc_id")
        .collect()
    )
    assert sum(row.n_removed_lines for row in rows) == 21
    assert [row.clean_text for row in rows] == [*bodies, "Moved"]
    assert [(row.doc_id, row.base_failed) for row in rows if not row.kept] == [
        (4000, False)
    ]


def test_preserves_near_duplicate_text_and_removes_template_text(spark):
    article = generate_text(100, 200)
    template = generate_text(101, 140)
    footer = "\nAll rights reserved."
    near_duplicates = [replace_random_words(article, 2, seed) for seed in range(30)]
    others = [
        f"{article}\n{generate_text(102, 400)}",
        *(generate_text(n, 200) for n in range(4)),
    ]
    stubs = [generate_text(n, 60) for n in range(10, 16)]
    texts = [text + footer for text in near_duplicates + others] + [
        f"{template}\n{stub}" for stub in stubs
    ]
    docs = documents(spark, texts)
    verdicts = evaluate_quality(docs).orderBy("doc_id").toArrow()
    assert verdicts["kept"].to_pylist() == [True] * 35 + [False] * 6
    assert verdicts["clean_text"].to_pylist() == near_duplicates + others + stubs
    assert_same_rows(
        verdicts, corpus.run_sql(QUALITY_VERDICTS_SQL, documents=docs.toArrow())
    )


def test_empty_input(spark):
    assert filter_by_quality(documents(spark, [])).collect() == []


def test_query_matches_sql_and_uses_no_python_udfs(spark, data_dir):
    location = data_dir / "sf0.01"
    verdicts = queries.quality_verdicts(spark, str(location))
    assert not re.search("Python|Pandas|Arrow", corpus.get_executed_plan(verdicts))
    table = pq.read_table(location / "documents.parquet")
    assert_same_rows(
        verdicts.toArrow(), corpus.run_sql(QUALITY_VERDICTS_SQL, documents=table)
    )
