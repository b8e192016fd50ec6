import random

import pyarrow.parquet as pq

from docketry.llm import queries
from docketry.llm.sql_statements import URL_VERDICTS_SQL
from docketry.llm.url_filter import filter_urls
from tests.llm import corpus
from tests.support import assert_same_rows

RULES_SCHEMA = "host string, path string, verdict string"


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_hosts_paths_and_edge_case_urls(spark):
    long_host = "x." * 3000 + "example.org"
    cases = {
        "https://W.Example.ORG/es/1?x=/y#z": (
            "w.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?q=/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://É.com/de/\n?u=http://org/": ("É.com", "/de/\n", "com/de/", "block"),
        f"http://{long_host}/es/": (long_host, "/es/", "example.org/es/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = corpus.with_conflicting_columns(
        make_pages_df(spark, cases), "host", "verdict"
    )
    incomplete_rules = [(None, "/", "block"), ("org", "/ES/", None)]
    rules = spark.createDataFrame([*queries.URL_RULES, *incomplete_rules], RULES_SCHEMA)
    rows = filter_urls(pages.union(pages), rules).collect()
    assert len(rows) == 2 * len(cases)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == cases
    corpus.assert_conflicting_columns_preserved(rows)


def test_nested_rules_across_range_partitions_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host():
        return ".".join(
            rng.choices(["a", "b", "a-b", "ab", "c" * 60], k=rng.randint(1, 4))
        )

    def generate_path():
        return "/" + "".join(rng.choices("x/y", k=rng.randrange(5)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    urls = [
        f"http://{rng.choice([generate_host(), 'b.a'])}{generate_path()}"
        for _ in range(3000)
    ]
    verdicts = filter_urls(
        make_pages_df(spark, urls), spark.createDataFrame(rules, RULES_SCHEMA), "block"
    )
    rows = verdicts.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len(rows) == len(urls)
    for row in rows:
        host_rules = [rule for rule in rules if f".{row.host}".endswith(f".{rule[0]}")]
        matching_rules = [rule for rule in host_rules if row.path.startswith(rule[1])]
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]),
            default=None,
        )
        expected = (
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "block")
        )
        assert (row.rule, row.verdict) == expected
    assert len({row.task for row in rows if row.host == "b.a"}) >= 3


def test_empty_pages_or_rules(spark):
    rules = spark.createDataFrame(queries.URL_RULES, RULES_SCHEMA)
    assert filter_urls(make_pages_df(spark, []), rules).isEmpty()
    (row,) = filter_urls(
        make_pages_df(spark, ["http://a/"]), spark.createDataFrame([], RULES_SCHEMA)
    ).collect()
    assert (row.rule, row.verdict) == (None, "allow")


def test_query_matches_sql(spark, data_dir):
    location = data_dir / "sf0.1"
    expected = corpus.run_sql(
        URL_VERDICTS_SQL, pages=pq.read_table(location / "pages.parquet")
    )
    assert_same_rows(queries.url_verdicts(spark, str(location)).toArrow(), expected)
