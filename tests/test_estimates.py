"""Test sketches, samples and models against exact results or holdout data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.support import (
    DAY,
    make_df,
    explain_plan,
    collect_dicts,
    query_duckdb,
    tills,
    collect_sorted_tuples,
)
from tillwright.analytics import anomalies, audits, behaviour, forecast, sketches
from tillwright.operators.summary import drawer_summary
from tillwright.plans.catalog import PLANS
from tillwright.plans.statements import get_statement
from tillwright.schemas import DRAWER_KEY
from tillwright.sources.inputs import InputTables

RATE_COLUMNS = ("delete_rate", "refund_rate", "void_rate", "discount_rate")


@pytest.fixture(params=["medium_chain", "awkward_chain"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    amounts_by_group = defaultdict(list)
    sales_query = "FROM payments WHERE method IN ('Cash', 'Debit', 'Credit') AND pay_amt > 0 ORDER BY pay_amt"
    for payment in query_duckdb(folder, sales_query):
        for store in (payment["store"], None):
            amounts_by_group[store, payment["method"]].append(payment["pay_amt"])
    estimates = PLANS["approx_payment_quantiles"](spark, folder).collect()
    assert len(estimates) == len(amounts_by_group)
    for row in estimates:
        amounts = amounts_by_group[row.store, row.method]
        tolerance = len(amounts) / 2000 + 1
        assert row.payment_rows == len(amounts) and row.p50 <= row.p90 <= row.p99
        for quantile, amount in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_quantiles_preserve_precision_of_extreme_amounts(spark):
    min_amount = Decimal("0.0001")
    max_amount = Decimal("999999999999999.9999")
    payments = make_df(
        spark,
        "payments",
        [{"method": "Cash", "pay_amt": amount} for amount in (min_amount, max_amount)],
    )
    estimates = sketches.approx_payment_quantiles(payments)
    assert (
        collect_sorted_tuples(estimates, "payment_rows", "p50", "p99")
        == [(2, min_amount, max_amount)] * 2
    )


def test_quantiles_stay_accurate_when_full_sketches_are_merged(spark, small_chain):
    num_rows = 600_000
    payments = spark.range(1, num_rows + 1).selectExpr(
        "string(id % 3) AS store", "'Cash' AS method", "id AS pay_amt"
    )
    for row in sketches.approx_payment_quantiles(payments).collect():
        assert row.payment_rows == (num_rows if row.store is None else num_rows // 3)
        assert [float(amount) / num_rows for amount in row[3:]] == pytest.approx(
            [0.5, 0.9, 0.99], abs=0.001
        )
    assert (
        explain_plan(PLANS["approx_payment_quantiles"](spark, small_chain)).count(
            "ReadSchema:"
        )
        == 1
    )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, folder
):
    exact_counts = query_duckdb(
        folder,
        """
        SELECT level, period, count(*) AS payment_rows,
               count(DISTINCT (store, emp)) FILTER (emp IS NOT NULL) AS cashiers,
               count(DISTINCT (store, ws)) FILTER (ws IS NOT NULL) AS tills,
               count(DISTINCT (store, invoice_no)) FILTER (invoice_no IS NOT NULL) AS paid_invoices
        FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS level,
                     unnest([dt, date_trunc('week', dt), date_trunc('month', dt), NULL])::DATE AS period
              FROM payments)
        GROUP BY ALL""",
    )
    payments = InputTables(spark, folder).read("payments")
    result = sketches.approx_active_cashiers(payments)
    estimates = {(row["level"], row["period"]): row for row in collect_dicts(result)}
    assert len(estimates) == len(exact_counts)
    for expected in exact_counts:
        estimate = estimates[expected["level"], expected["period"]]
        assert estimate["payment_rows"] == expected["payment_rows"]
        for column in ("cashiers", "tills", "paid_invoices"):
            assert estimate[column] == pytest.approx(expected[column], rel=0.03)
    with_duplicates = sketches.approx_active_cashiers(
        payments.union(payments).repartition(5)
    )
    assert collect_sorted_tuples(
        with_duplicates.drop("payment_rows")
    ) == collect_sorted_tuples(result.drop("payment_rows"))


def test_audit_sample_is_deterministic_ten_percent_per_stratum(spark, folder):
    cash_by_drawer = {
        tuple(map(row.get, DRAWER_KEY)): row["cash_amount"]
        for row in query_duckdb(folder, get_statement("tender_totals"))
    }
    stratum_sizes = Counter(
        (store, day.replace(day=1)) for store, day, _ in cash_by_drawer
    )
    payments = InputTables(spark, folder).read("payments")
    sample = collect_sorted_tuples(audits.audit_sample(payments))

    sample_sizes = Counter(
        (store, day.replace(day=1)) for store, day, *_ in set(sample)
    )
    assert sample_sizes == {
        stratum: math.ceil(size / 10) for stratum, size in stratum_sizes.items()
    }
    for store, day, ws, *metrics in sample:
        stratum = store, day.replace(day=1)
        assert metrics == [
            stratum_sizes[stratum],
            sample_sizes[stratum],
            cash_by_drawer[store, day, ws],
        ]
    assert collect_sorted_tuples(audits.audit_sample(payments.repartition(5))) == sample
    assert collect_sorted_tuples(audits.audit_sample(payments, seed=2)) != sample


def test_audit_sample_is_uniform_across_days_and_workstations(spark):
    days = [DAY + timedelta(days=offset) for offset in range(5)]
    payments = [
        {"store": str(store), "dt": day, "ws": ws}
        for store in range(2000)
        for day in days
        for ws in "12"
    ]
    sample_counts = Counter(
        collect_sorted_tuples(
            audits.audit_sample(make_df(spark, "payments", payments)), "dt", "ws"
        )
    )
    assert len(sample_counts) == 10 and all(
        150 < count < 250 for count in sample_counts.values()
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline_on_holdout_week(
    spark, sample_data, scale
):
    folder = str(sample_data / scale)
    sales = defaultdict(int)
    for drawer in query_duckdb(folder, get_statement("retail_sales")):
        sales[drawer["store"], drawer["dt"]] += drawer["retail_sales"]
    week = timedelta(days=7)
    last_day = max(day for _, day in sales)
    rows = PLANS["forecast_store_sales"](spark, folder).collect()
    assert sorted(row[:4] for row in rows) == [
        (store, day, amount, sales.get((store, day - week), 0))
        for (store, day), amount in sorted(sales.items())
        if day > last_day - week
    ]
    total_abs_error = sum(abs(row.forecast - float(row.retail_sales)) for row in rows)
    assert total_abs_error < 0.8 * float(
        sum(abs(row.baseline - row.retail_sales) for row in rows)
    )


def test_forecast_ignores_holdout_sales_and_covers_new_stores(spark):
    def run_forecast(history, amount):
        holdout = [
            {"store": store, "dt": DAY + timedelta(days=28), "pay_amt": amount}
            for store in ("NEW", "NORTH")
        ]
        return collect_sorted_tuples(
            forecast.forecast_store_sales(
                make_df(spark, "payments", history + holdout)
            ),
            "forecast",
        )

    history = [
        {"dt": DAY + timedelta(days=offset), "pay_amt": "100"} for offset in range(22)
    ]
    assert (
        run_forecast(history, "1") == run_forecast(history, "5000") == [(100,), (100,)]
    )
    assert run_forecast([], "1") == [(0,), (0,)]


def test_forecast_uses_full_history_weighted_by_recency(spark):
    sales = [
        {"dt": DAY + timedelta(days=offset), "pay_amt": "100" if offset < 60 else "300"}
        for offset in range(100)
    ]
    history = forecast.daily_retail_sales(make_df(spark, "payments", sales))
    predictions = [
        forecast.forecast_sales(history, history.limit(1), days).first().forecast
        for days in (14, 10_000)
    ]
    assert predictions == [300, 100]


def kmeans_cost(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def test_segments_have_lower_kmeans_cost_than_mean_split(spark, medium_chain):
    cashiers = PLANS["cashier_segments"](spark, medium_chain).collect()
    invoice_counts = Counter(
        (row["store"], row["emp"])
        for row in query_duckdb(medium_chain, "FROM invoices WHERE emp NOTNULL")
    )
    action_log = query_duckdb(medium_chain, "FROM action_log")
    action_counts = Counter(
        (row["store"], row["emp"], row["action_code"]) for row in action_log
    )
    assert sorted(row[:-1] for row in cashiers) == [
        (*cashier, count, *(action_counts[*cashier, code] / count for code in "1239"))
        for cashier, count in sorted(invoice_counts.items())
        if count >= 20
    ]
    points = np.array([[row[column] for column in RATE_COLUMNS] for row in cashiers])
    segments = np.array([row.segment for row in cashiers])
    above_mean = points > points.mean(0)
    assert set(segments) == {0, 1, 2, 3}
    assert kmeans_cost(points, segments) < kmeans_cost(
        points, 2 * above_mean[:, 0] + above_mean[:, 3]
    )


@pytest.mark.parametrize(
    ("refunds", "segments"),
    [([0, 0, 1, 2, 9, 9], 4), ([0, 3, 3, 3], 2), ([1, 1, 1], 1), ([], 0)],
)
def test_segment_count_is_limited_by_distinct_rates(spark, refunds, segments):
    invoices = [{"emp": str(emp)} for emp in range(len(refunds))] * 30
    actions = [
        {"emp": str(emp), "action_code": "2"}
        for emp, count in enumerate(refunds)
        for _ in range(count)
    ]
    result = behaviour.cashier_segments(
        make_df(spark, "invoices", invoices), make_df(spark, "action_log", actions)
    )
    assert sorted(
        segment
        for _, segment in set(collect_sorted_tuples(result, "refund_rate", "segment"))
    ) == list(range(segments))


def test_injected_anomalies_score_highest_against_store_baseline(spark):
    rng = random.Random(1)
    rows_by_table = defaultdict(list)
    for store, cash_share in (("CASHY", 0.9), ("CARDS", 0.1)):
        for ws in map(str, range(40)):
            drawer = {"store": store, "ws": ws}
            share = 0.1 if (store, ws) == ("CASHY", "0") else cash_share
            void_count = 30 if (store, ws) == ("CARDS", "1") else rng.randrange(3)
            methods = rng.choices(["Cash", "Gift"], [share, 1 - share], k=50)
            rows_by_table["payments"] += [
                drawer | {"method": method, "pay_amt": "10"} for method in methods
            ]
            rows_by_table["invoices"] += [drawer] * 50
            rows_by_table["action_log"] += [drawer | {"action_code": "3"}] * void_count
    scores = anomalies.drawer_anomaly_scores(
        drawer_summary(tills(spark, **rows_by_table))
    )
    expected = [("CARDS", "1", "void_rate"), ("CASHY", "0", "cash_share")]
    assert (
        collect_sorted_tuples(scores.where("is_unusual"), "store", "ws", "reason")
        == expected
    )
    assert (
        collect_sorted_tuples(
            scores.orderBy(scores.score.desc()).limit(2), "store", "ws", "reason"
        )
        == expected
    )


def test_extreme_share_is_reported_without_clipping(spark):
    payments = [{"ws": str(ws), "pay_amt": "10"} for ws in range(20)]
    summary = drawer_summary(
        tills(spark, payments=payments, payouts=[{"line_amt": "5000"}])
    )
    outlier = anomalies.drawer_anomaly_scores(summary).where("ws = '1'")
    assert collect_sorted_tuples(outlier, "reason", "observed") == [
        ("payout_share", 500)
    ]


def test_every_drawer_gets_a_finite_score(spark, folder):
    scores = PLANS["drawer_anomaly_scores"](spark, folder).collect()
    assert len(scores) == len(query_duckdb(folder, get_statement("list_drawers")))
    assert all(
        math.isfinite(row.score) and row.reason in anomalies.FEATURES for row in scores
    )
    assert 0.3 < np.median([row.score for row in scores]) < 1.5
