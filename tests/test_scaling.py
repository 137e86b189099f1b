"""Test physical plans and the code paths used only for large or skewed data."""

import random

import pytest

from tests.support import (
    assert_matches_reference_sql,
    at,
    make_df,
    explain_plan,
    collect_sorted_tuples,
)
from tillwright.analytics import behaviour, cashiers, components, handovers
from tillwright.functions.frames import join_lookup
from tillwright.operators import ledger, ordering, selection, staging, summary
from tillwright.plans.catalog import PLANS
from tillwright.schemas import DRAWER_KEY
from tillwright.session import settings
from tillwright.sources.inputs import InputTables
from tillwright.sources.table import Table


@pytest.fixture
def tiny_slices(spark):
    """Disable AQE partition coalescing so that even small inputs span multiple range buckets."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_join_lookup_uses_skew_join_when_too_large_to_broadcast(spark):
    skew_config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 999) AS store", "xxhash64(id) AS amount"
    )
    with settings(spark, skew_config):
        joined = join_lookup(df, df.groupBy("store").count(), ["store"])
        per_store = joined.groupBy("store", "count").agg({"amount": "max"})
        assert max(count for _, count, _ in per_store.collect()) == 30_000
    assert "SortMergeJoin(skew=true)" in explain_plan(per_store)


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("name", ["queue_backlog", "sales_trend", "cashier_scorecard"])
def test_positions_and_ranks_continue_across_range_buckets(spark, awkward_chain, name):
    assert_matches_reference_sql(PLANS[name](spark, awkward_chain), awkward_chain, name)


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("invoices_per_task", [0, 5])
def test_range_bucketing_large_drawers_preserves_handovers(
    spark, awkward_chain, invoices_per_task
):
    turns = handovers.cashier_handovers(
        InputTables(spark, awkward_chain).read("invoices"), invoices_per_task
    )
    assert_matches_reference_sql(turns, awkward_chain, "cashier_handovers")


@pytest.mark.usefixtures("tiny_slices")
def test_cashier_turn_can_span_multiple_range_buckets(spark):
    invoices = [
        {"emp": emp, "invoice_time": at(9, micros=offset)}
        for offset, emp in enumerate("A" * 50 + "B" + "A" * 29)
    ]
    turns = handovers.cashier_handovers(
        make_df(spark, "invoices", invoices), invoices_per_task=10
    )
    expected = [(1, "A", None, 50), (2, "B", "A", 1), (3, "A", "B", 29)]
    assert (
        collect_sorted_tuples(turns, "turn_no", "emp", "previous_emp", "num_txn")
        == expected
    )


def test_effects_match_reference_when_store_exceeds_task_limit(spark, awkward_chain):
    inputs = InputTables(spark, awkward_chain)
    effects = behaviour.cashier_or_till_effects(
        inputs.read("invoices"), inputs.read("action_log"), cells_per_task=0
    )
    assert_matches_reference_sql(effects, awkward_chain, "cashier_or_till_effects")


def test_single_group_of_tied_rows_is_balanced_across_range_buckets(spark):
    num_rows = 2_000_000
    df = spark.range(num_rows).selectExpr("'HUB' AS store", "0 AS tied", "id")
    bucket_counts = (
        ordering.with_range_bucket(df, ["store", "tied", "id"]).groupBy("slice").count()
    )
    assert max(count for _, count in bucket_counts.collect()) < 1.5 * num_rows / 8
    positions = ordering.with_position(df, ["tied", "id"], within=["store"])
    assert (
        positions.where(f"position = id + 1 AND group_size = {num_rows}").count()
        == num_rows
    )


def test_long_handover_chain_converges_to_one_component_in_few_iterations(
    spark, monkeypatch
):
    calls, original_leaders = [], components._leaders
    monkeypatch.setattr(
        components, "_leaders", lambda *args: calls.append(1) or original_leaders(*args)
    )
    payouts = [
        {"ws": str(edge), "emp": f"{edge + offset:04}"}
        for edge in range(400)
        for offset in (0, 1)
    ]
    random.Random(1).shuffle(payouts)
    crews = cashiers.shared_drawer_crews(
        make_df(spark, "payments", []), make_df(spark, "payouts", payouts)
    )
    assert (
        collect_sorted_tuples(crews, "crew", "crew_size", "crew_drawers")
        == [("0000", 401, 400)] * 401
    )
    assert len(calls) < 15


@pytest.mark.parametrize(("name", "tables"), [("attach_sales_totals", 5)])
def test_reports_scan_each_table_once_and_stay_in_the_jvm(
    spark, small_chain, name, tables
):
    plan = explain_plan(PLANS[name](spark, small_chain))
    assert plan.count("ReadSchema:") == tables
    assert not any(
        node in plan
        for node in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
    )


def test_summary_filters_are_pushed_down_to_every_scan(spark, small_chain):
    drawers = summary.drawer_summary(InputTables(spark, small_chain).tills())
    plan = explain_plan(selection.select_drawers(drawers, "HUB", "2024/01/15"))
    assert plan.count("EqualTo(store,HUB)") == plan.count("EqualTo(dt,2024-01-15)") == 4


def test_scope_date_filter_is_pushed_down_to_every_scan(spark, small_chain):
    scope = selection.Scope(
        spark.range(2).selectExpr("'HUB' AS store", "DATE '2024-01-15' + int(id) AS dt")
    )
    plan = explain_plan(
        scope.keep(ledger.build_till_ledger(InputTables(spark, small_chain).tills()))
    )
    assert plan.count("In(dt, [2024-01-15,2024-01-16])") == 4


def test_staging_tables_share_one_payments_scan(spark, small_chain):
    inputs = InputTables(spark, small_chain)
    staging_tables = staging.build_staging_tables(
        inputs.tills(), inputs.read("store_params")
    )
    assert not any("payments.parquet" in explain_plan(df) for df in staging_tables)


def test_stale_reports_shuffles_only_stale_drawer_rows(spark, small_chain):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain_plan(PLANS["stale_reports"](spark, small_chain))
    assert plan.count("BroadcastHashJoin LeftSemi") == plan.count("ReadSchema:") == 4


def test_scan_prunes_unused_columns(spark, small_chain):
    plan = explain_plan(PLANS["cash_rounding"](spark, small_chain))
    assert (
        "ReadSchema: struct<store:string,dt:date,ws:string,payment_discount:decimal(19,4)>"
        in plan
    )


def test_date_filter_prunes_partitions_in_every_load(spark, output):
    table = Table(spark, output, DRAWER_KEY)
    for ws in "12":
        table.merge(make_df(spark, "payouts", [{"ws": ws}]))
    plan = explain_plan(selection.select_drawers(table.read(), day="2024-01-15"))
    filters = [
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    ]
    assert len(filters) == plan.count("ReadSchema:") and all(
        "= 2024-01-15" in line for line in filters
    )
