"""Tests for the physical plan properties that jobs need to scale to large, skewed inputs."""

import re
from collections.abc import Iterator
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from docketry.comparison import versions
from docketry.monitoring import alerts, run_audit, run_history
from docketry.operators import pieces
from docketry.operators.combine import MAX_BROADCAST_KEYS, prefilter, top_per_key
from docketry.period import FULL_HISTORY
from docketry.plans import bookings, evidence
from docketry.plans.classification import classify, classify_legacy, report_select_exprs
from docketry.plans.queries import first_ruling_after_hearing
from docketry.sources import schemas
from docketry.sources.scratch import write_table
from docketry.sources.tables import Sources, open_sources
from tests.support import settings

# Simulate a cluster: many partitions, and only the fixed-size tables are small enough to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}
REPORT_EXPRS = report_select_exprs(FULL_HISTORY.as_of)

JOBS = {
    "current rule": lambda s: classify(s, FULL_HISTORY).selectExpr(*REPORT_EXPRS),
    "legacy rule": lambda s: classify_legacy(s, FULL_HISTORY).selectExpr(*REPORT_EXPRS),
    "changed labels": lambda s: versions.get_label_change_evidence(s, FULL_HISTORY),
    "next hearing": lambda s: bookings.next_bookings(s[schemas.HEARINGS]),
    "diligence counts": lambda s: evidence.diligence_counts(s, FULL_HISTORY),
    "volume changes": lambda s: run_history.compute_volume_changes(
        s[schemas.RUN_LOG], 2
    ),
    "grades": lambda s: alerts.kpi_grades(s[schemas.RUN_LOG]),
    "alerts": lambda s: alerts.current_alerts(s[schemas.RUN_LOG], datetime(2030, 1, 1)),
    "hash chain": lambda s: run_audit.find_hash_chain_breaks(s[schemas.RUN_LOG]),
}


# Column overrides that skew a third of each table's rows onto one case or installation,
# and optionally onto one timestamp as well.
HOT_KEY_OVERRIDES = {
    table: {case_id_col: "1"} for table, case_id_col in schemas.CASE_ID_COLUMNS.items()
} | {
    schemas.RUN_LOG: {
        "fonte": "'hot'",
        "hash_anterior": "NULL",
        "dt_execucao": "timestamp_seconds(pmod(hash(id_execucao), 30 * 86400))",
    }
}
_NOON = "TIMESTAMP_NTZ'2024-06-03 12:00'"
_TIMESTAMP_OVERRIDES = {
    schemas.HEARINGS: {"dt_inicio": _NOON, "dt_marcacao": _NOON},
    schemas.MOVEMENTS: {"dt_atualizacao": _NOON},
    schemas.RUN_LOG: {"dt_execucao": "timestamp_seconds(0)"},
}
HOT_KEY_AND_TIMESTAMP_OVERRIDES = {
    table: overrides | _TIMESTAMP_OVERRIDES.get(table, {})
    for table, overrides in HOT_KEY_OVERRIDES.items()
}


@pytest.fixture(
    scope="module",
    params=[HOT_KEY_OVERRIDES, HOT_KEY_AND_TIMESTAMP_OVERRIDES],
    ids=["one key", "one instant"],
)
def skewed(request, spark, data_dir) -> Sources:
    sample_sources = open_sources(spark, str(data_dir / "sf0.1"))

    def read_skewed_table(table: str) -> DataFrame:
        df = sample_sources[table]
        overrides = request.param.get(table)
        if not overrides:
            return df
        exprs = {
            name: f"if(pmod(hash(*), 3) = 0, {value}, {name})"
            for name, value in overrides.items()
        }
        skewed_df = df.selectExpr(*(f"{exprs.get(c, c)} AS {c}" for c in df.columns))
        # Spark splits a skewed partition by map task, so the input must span several files.
        return write_table(skewed_df.repartition(8))

    return Sources(spark, read_skewed_table)


def execute_and_get_plan(df: DataFrame):
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().executedPlan()


def walk_plan(plan, ancestors=()) -> Iterator[tuple]:
    """Yield each node of a final adaptive plan with its ancestors' descriptions, parent first."""
    yield plan, ancestors
    name = plan.nodeName()
    children = plan.children()
    inputs = [children.apply(i) for i in range(children.size())]
    for child in [plan.plan()] if name.endswith("QueryStage") else inputs:
        yield from walk_plan(child, (plan.simpleString(5), *ancestors))


@pytest.mark.parametrize("job", JOBS)
def test_hot_key_is_not_shuffled_to_single_task(spark, skewed, job):
    with settings(spark, LARGE_SCALE_CONF):
        plan = execute_and_get_plan(JOBS[job](skewed))

    assert not re.search("NestedLoop|Cartesian|Python", plan.toString())
    for node, ancestors in walk_plan(plan):
        if node.nodeName() == "ShuffleQueryStage":
            sizes = list(node.mapStats().get().bytesByPartitionId())
            has_skew_split = "skewed" in ancestors[0]
            assert (
                sum(sizes) < 100_000 or has_skew_split or max(sizes) < 0.15 * sum(sizes)
            ), ancestors[:3]


# The legacy rule reads the text of every event code, so a comparison can push down only the
# period filter.
@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("current rule", "In(id_evento"),
        ("changed labels", "GreaterThanOrEqual(dt_atualizacao"),
    ],
)
def test_movements_are_scanned_once_and_codegen_fits_jit_limit(
    spark, data_dir, job, pushed
):
    sources = open_sources(spark, str(data_dir / "sf0.1"))
    limited_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "100k",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    }
    with settings(spark, limited_broadcast_conf):
        plan = execute_and_get_plan(JOBS[job](sources))

    scans = [node for node, _ in walk_plan(plan) if node.nodeName().startswith("Scan")]
    (movements_scan,) = [
        scan for scan in scans if "id_evento" in scan.schema().fieldNames()
    ]
    assert pushed in movements_scan.metadata().apply("PushedFilters")
    generated_code = (
        spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(plan)
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_splitting_skewed_hours_does_not_rescan_movements(spark, data_dir, monkeypatch):
    plans = []

    def record_plan_and_write(df: DataFrame) -> DataFrame:
        plans.append(execute_and_get_plan(df))
        return write_table(df)

    monkeypatch.setattr(pieces, "write_table", record_plan_and_write)
    with settings(spark, LARGE_SCALE_CONF):
        plans.append(
            execute_and_get_plan(
                first_ruling_after_hearing(spark, str(data_dir / "sf0.01"))
            )
        )

    nodes = [node for plan in plans for node, _ in walk_plan(plan)]
    scans = [node for node in nodes if node.nodeName().startswith("Scan")]
    assert len(plans) == 2
    assert sum("id_evento" in scan.schema().fieldNames() for scan in scans) == 1


def test_large_top_n_is_limited_per_task_before_shuffle(spark):
    top_df = top_per_key(
        spark.range(0, 40_000, numPartitions=4), ["id % 2"], "id DESC", 1500
    )
    stages = [
        node
        for node, _ in walk_plan(execute_and_get_plan(top_df))
        if node.nodeName() == "ShuffleQueryStage"
    ]
    assert (
        stages[0].shuffle().metrics().apply("shuffleRecordsWritten").value()
        == 4 * 2 * 1500
    )
    assert top_df.selectExpr("count(*)", "min(id)", "max(posicao)").first() == (
        3000,
        37_000,
        1500,
    )


def test_prefilter_broadcasts_only_small_key_sets(spark):
    df, keys_df = spark.range(10), spark.range(3)
    assert prefilter(df, keys_df, 3).count() == 3
    assert prefilter(df, keys_df, MAX_BROADCAST_KEYS + 1) is df
