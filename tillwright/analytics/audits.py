"""Data quality checks for till data, and reconciliation against the tills' own counters."""

from decimal import Decimal

from pyspark.sql import DataFrame

from tillwright.functions.dates import IS_LATE, trunc_month
from tillwright.functions.frames import union_all
from tillwright.functions.money import cast_money, total
from tillwright.functions.sql import array, exprs, case_when_label, literal
from tillwright.operators import ledger
from tillwright.operators.ordering import with_position
from tillwright.operators.selection import filter_drawer_rows
from tillwright.operators.summary import get_closing_totals
from tillwright.schemas import AMOUNT_COLUMNS, CASHIER, DRAWER_KEY, STORE_DAY_KEY
from tillwright.session import checkpointed
from tillwright.sources.inputs import Tills


def reconcile_till_totals(
    payments: DataFrame,
    invoices: DataFrame,
    sales_totals: DataFrame,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Return each till's closing counters minus the sales and taxes summed from its rows, with a match status."""
    entries = union_all(
        [
            ledger.build_payment_entries(payments, DRAWER_KEY),
            ledger.build_invoice_entries(invoices, DRAWER_KEY),
        ]
    )
    row_totals = ledger.aggregate_entries(entries).selectExpr("*", "true AS has_rows")
    joined = row_totals.join(
        get_closing_totals(sales_totals).selectExpr("*", "true AS has_totals"),
        list(DRAWER_KEY),
        "full",
    )
    column_pairs = {
        "total_diff": ("ext_total_sales", "gross"),
        "tax1_diff": ("ext_tax1", "tax1"),
        "tax2_diff": ("ext_tax2", "tax2"),
    }
    differences = {
        name: f"IF(has_rows AND has_totals, {cast_money(f'coalesce({counter_col}, 0) - coalesce({total_col}, 0)')}, NULL)"
        for name, (counter_col, total_col) in column_pairs.items()
    }
    within_tolerance = " AND ".join(
        f"abs({difference}) <= {tolerance:f}" for difference in differences.values()
    )
    status_conditions = {
        "no_totals": "has_totals IS NULL",
        "no_rows": "has_rows IS NULL",
        "match": within_tolerance,
    }
    status = case_when_label(status_conditions, otherwise="differs")
    return joined.select(*DRAWER_KEY, *exprs(status=status, **differences))


def drawer_exceptions(tills: Tills) -> DataFrame:
    """Return the drawers whose reports need review, with one row per drawer and ``reason``."""
    invoice_aggs = exprs(
        num_txn="count(*)",
        first_time="min(invoice_time)",
        off_clock="CAST(min(invoice_time) AS DATE) < dt OR CAST(max(invoice_time) AS DATE) > dt + 1",
    )
    entries = union_all(
        [
            ledger.build_payment_entries(tills.payments),
            ledger.build_payout_entries(tills.payouts),
            filter_drawer_rows(tills.invoices).groupBy(*CASHIER).agg(*invoice_aggs),
            filter_drawer_rows(tills.action_log).select(*DRAWER_KEY).distinct(),
        ]
    ).repartition(*DRAWER_KEY)
    cashiers = ledger.aggregate_entries(
        entries, CASHIER, first_time="min(first_time)", off_clock="any(off_clock)"
    )
    with_opened_flag = cashiers.selectExpr(
        "*", "first_time = min(first_time) OVER (PARTITION BY store, dt, ws) AS opened"
    )
    reason_conditions = {
        "no_payments": "count(gross) = 0",
        "no_invoices": "count(num_txn) = 0",
        "negative_cash": f"{total('cash')} < {total('line_amt')}",
        "payout_without_cash": "any(line_amt IS NOT NULL AND cash IS NULL)",
        "tied_opening": "count_if(opened AND emp IS NOT NULL) > 1",
        "wrong_clock": "any(off_clock)",
    }
    matched_reasons = array(
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in reason_conditions.items()
    )
    drawers = with_opened_flag.groupBy(*DRAWER_KEY).agg(*exprs(reasons=matched_reasons))
    return drawers.selectExpr(*DRAWER_KEY, "explode(reasons) AS reason").where(
        "reason IS NOT NULL"
    )


def missing_store_days(payments: DataFrame) -> DataFrame:
    """Find date ranges with no payments between each store's first day and the chain's last day."""
    store_days = checkpointed(payments.select(*STORE_DAY_KEY).distinct())
    with_chain_end = store_days.withColumn(
        "chain_end", store_days.selectExpr("max(dt)").scalar()
    )
    gaps = with_chain_end.selectExpr(
        "store",
        "dt + 1 AS first_day",
        "coalesce(lead(dt) OVER (PARTITION BY store ORDER BY dt) - 1, chain_end) AS last_day",
        "chain_end",
    )
    return gaps.where("first_day <= last_day").selectExpr(
        "store",
        "first_day",
        "last_day",
        "datediff(last_day, first_day) + 1 AS days",
        "last_day = chain_end AS ongoing",
    )


def arrival_delays(tills: Tills, percentile: int = 99) -> DataFrame:
    """Measure ingestion delay per table and store, in whole hours after the business day ends.

    ``hours_for_most`` is the delay at ``percentile`` and ``hours_for_all`` is the maximum. ``late_rows`` counts rows
    that missed the morning run. The percentile is exact because it is computed from an hourly histogram.
    """
    delay_cols = exprs(
        hours="greatest(24L * datediff(date(loaded_at), dt + 1) + hour(loaded_at) + 1, 0)",
        is_late=IS_LATE,
    )
    arrivals = union_all(
        df.select("store", *exprs(source=literal(name)), *delay_cols)
        for name, df in tills.by_name().items()
    )
    window = "PARTITION BY source, store"
    reaches_percentile = f"100 * sum(count) OVER ({window} ORDER BY hours) >= {percentile} * sum(count) OVER ({window})"
    histogram = (
        arrivals.groupBy("source", "store", "hours", "is_late")
        .count()
        .select("*", *exprs(enough=reaches_percentile))
    )
    delay_aggs = exprs(
        row_count="sum(count)",
        late_rows="sum(IF(is_late, count, 0))",
        hours_for_most="min(hours) FILTER (WHERE enough)",
        hours_for_all="max(hours)",
    )
    return histogram.groupBy("source", "store").agg(*delay_aggs)


def repeated_row_impact(tills: Tills) -> DataFrame:
    """Count duplicate rows (ignoring ``loaded_at``) and sum their amounts per table and store-day."""
    row_counts = union_all(
        df.groupBy(*df.drop("loaded_at").columns)
        .agg(*exprs(copies="count(*)"))
        .select(
            *STORE_DAY_KEY,
            "copies",
            *exprs(source=literal(name), amount=AMOUNT_COLUMNS[name]),
        )
        for name, df in tills.by_name().items()
    )
    impact_aggs = exprs(
        all_rows="sum(copies)",
        extra_rows="sum(copies - 1)",
        extra_amount=total("amount * (copies - 1)", where="copies > 1"),
    )
    return (
        row_counts.groupBy("source", *STORE_DAY_KEY)
        .agg(*impact_aggs)
        .where("extra_rows > 0")
    )


def payout_voucher_check(payouts: DataFrame) -> DataFrame:
    """Find payout vouchers with no total, conflicting totals, or a total that differs from the sum of their lines."""
    line_sum = total("line_amt")
    problem_conditions = {
        "no_total": "max(pay_total) IS NULL",
        "totals_disagree": "min(pay_total) <> max(pay_total)",
        "sum_differs": f"{line_sum} <> max(pay_total)",
    }
    voucher_aggs = exprs(
        problem=case_when_label(problem_conditions),
        line_count="count(*)",
        line_sum=line_sum,
        stated_total="max(pay_total)",
        difference=cast_money(f"{line_sum} - max(pay_total)"),
    )
    vouchers = (
        payouts.where("payout_no IS NOT NULL")
        .groupBy("store", "payout_no")
        .agg(*voucher_aggs)
    )
    return vouchers.where("problem IS NOT NULL")


def cash_rounding_audit(payments: DataFrame) -> DataFrame:
    """Report the net gain or loss from five-cent rounding and count incorrectly rounded rows per store and month."""
    discount = "coalesce(payment_discount, 0)"
    is_cash = "method <=> 'Cash'"
    is_misrounded = f"abs({discount}) > 0.025 OR (pay_amt - {discount}) % 0.05 <> 0"
    flagged = filter_drawer_rows(payments).select(
        "store",
        "payment_discount",
        *exprs(
            month=trunc_month("dt"),
            is_cash=is_cash,
            bad_cash=f"{is_cash} AND pay_amt IS NOT NULL AND ({is_misrounded})",
            rounded_other=f"NOT {is_cash} AND {discount} <> 0",
        ),
    )
    rounding_aggs = exprs(
        cash_rows="count_if(is_cash)",
        five_cent_round=f"-{total('payment_discount')}",
        bad_cash_rows="count_if(bad_cash)",
        rounded_other_rows="count_if(rounded_other)",
        suspect_discount=total("payment_discount", where="bad_cash OR rounded_other"),
    )
    return flagged.groupBy("store", "month").agg(*rounding_aggs)


def audit_sample(payments: DataFrame, one_in_n: int = 10, seed: int = 1) -> DataFrame:
    """Sample exactly ``ceil(count / one_in_n)`` drawers for a cash recount, stratified by store and month.

    Drawers are ordered by a seeded hash of their key, so the sample does not depend on input order.
    """
    sampling_cols = exprs(
        month=trunc_month("dt"),
        lot=f"xxhash64({int(seed)}L, store, dt, ws)",
        cash_amount="coalesce(cash, 0)",
    )
    drawers = ledger.build_payment_entries(payments, DRAWER_KEY).select(
        *DRAWER_KEY, *sampling_cols
    )
    ranked = with_position(drawers, ["lot", "dt", "ws"], within=["store", "month"])
    sample_size = f"(group_size + {one_in_n - 1}) div {one_in_n}"
    return ranked.where(f"position <= {sample_size}").select(
        *DRAWER_KEY,
        *exprs(stratum_drawers="group_size", stratum_drawn=sample_size),
        "cash_amount",
    )
