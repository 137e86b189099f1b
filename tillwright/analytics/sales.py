"""Sales, tax and cash metrics by drawer, store and period.

Windows run over one store's daily rows, so partition size is bounded by the date range. Chain totals use aggregations.
"""

from decimal import Decimal

from pyspark.sql import DataFrame

from tillwright.functions.dates import trunc_month, trunc_week
from tillwright.functions.frames import join_lookup, union_all
from tillwright.functions.money import average_money, safe_divide, cast_money, total
from tillwright.functions.sql import exprs, is_in, named_struct
from tillwright.operators import ledger
from tillwright.operators.ordering import with_rank
from tillwright.operators.selection import filter_drawer_rows
from tillwright.schemas import STORE_DAY_KEY
from tillwright.session import checkpointed

_ROLLUP_MEASURES = ("retail_sales", "net_sales", "payout", "total_in_drawer")
_RUN_DAYS = 32


def sales_rollup(summary: DataFrame) -> DataFrame:
    """Roll up drawer summaries to store and chain level, by day, by month and overall."""
    sum_aggs = {
        "num_txn": "sum(num_txn)",
        **{name: total(name) for name in _ROLLUP_MEASURES},
    }
    daily_totals = summary.groupBy(*STORE_DAY_KEY).agg(
        *exprs(month=trunc_month("dt"), drawers="count(*)", **sum_aggs)
    )
    grouping_sets = [
        ["store", "dt"],
        ["store", "month"],
        ["store"],
        ["dt"],
        ["month"],
        [],
    ]
    level = """
        concat(IF(grouping(store) = 0, 'store_', 'chain_'),
               CASE WHEN grouping(dt) = 0 THEN 'day' WHEN grouping(month) = 0 THEN 'month' ELSE 'all' END)"""
    rollup = daily_totals.groupingSets(grouping_sets, "store", "dt", "month").agg(
        *exprs(level=level, drawers="sum(drawers)", **sum_aggs)
    )
    return rollup.selectExpr(
        "level",
        "store",
        "coalesce(dt, month) AS period",
        "drawers",
        *sum_aggs,
        f"{average_money('retail_sales', 'num_txn')} AS avg_txn_amt",
    )


def sales_trend(summary: DataFrame) -> DataFrame:
    """Return daily net sales per store with month-to-date and rolling 7-day totals, week-ago sales and chain rank."""
    daily_sales = summary.groupBy(*STORE_DAY_KEY).agg(
        *exprs(net_sales=total("net_sales"))
    )
    store_window = "PARTITION BY store ORDER BY unix_date(dt)"
    trend_cols = exprs(
        month_to_date=cast_money(
            f"sum(net_sales) OVER (PARTITION BY store, {trunc_month('dt')} ORDER BY dt)"
        ),
        last_7_days=cast_money(
            f"sum(net_sales) OVER ({store_window} RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
        ),
        week_ago=f"max(net_sales) OVER ({store_window} RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING)",
    )
    ranked = with_rank(daily_sales, "net_sales", within=["dt"], name="chain_rank")
    return ranked.repartition("store").select(
        *STORE_DAY_KEY, "net_sales", *trend_cols, "chain_rank"
    )


def tax_by_province(invoices: DataFrame, store_params: DataFrame) -> DataFrame:
    """Return the sales tax collected, refunded and due per province and month."""
    provinces = (
        store_params.where("field_id = 'COMP_PROV'")
        .groupBy("store")
        .agg(*exprs(prov="nullif(trim(max_by(field_value, seq)), '')"))
    )
    tax_aggs = {
        f"{tax}_{direction}": total(tax, where=f"{tax} {operator} 0")
        for tax in ("tax1", "tax2")
        for direction, operator in (("collected", ">"), ("refunded", "<"))
    }
    by_store_month = filter_drawer_rows(invoices).groupBy(
        "store", *exprs(month=trunc_month("dt"))
    )
    monthly_taxes = by_store_month.agg(*exprs(num_txn="count(*)", **tax_aggs))
    province_aggs = exprs(
        stores="count(*)",
        num_txn="sum(num_txn)",
        **{name: total(name) for name in tax_aggs},
        tax_due=total(" + ".join(tax_aggs)),
    )
    return (
        monthly_taxes.join(provinces, "store", "left")
        .groupBy("prov", "month")
        .agg(*province_aggs)
    )


def tender_mix(payments: DataFrame) -> DataFrame:
    """Return each tender type's share of a store's weekly payment total, alongside its chain-wide share."""
    tender = f"IF({is_in('method', ledger.TENDERS.values())}, method, 'Other')"
    store_totals = checkpointed(
        filter_drawer_rows(payments)
        .groupBy("store", *exprs(week_start=trunc_week("dt"), tender=tender))
        .agg(*exprs(payment_rows="count(*)", amount=total("pay_amt")))
    )
    chain_totals = store_totals.groupBy("week_start", "tender").agg(
        *exprs(amount="sum(amount)")
    )
    chain_shares = chain_totals.select(
        "week_start",
        "tender",
        *exprs(
            chain_share=safe_divide(
                "amount", "sum(amount) OVER (PARTITION BY week_start)"
            )
        ),
    )
    store_shares = store_totals.select(
        "*",
        *exprs(
            share=safe_divide(
                "amount", "sum(amount) OVER (PARTITION BY store, week_start)"
            )
        ),
    )
    return join_lookup(store_shares, chain_shares, ["week_start", "tender"]).select(
        *store_shares.columns, "chain_share"
    )


def bank_deposit_schedule(
    payments: DataFrame, payouts: DataFrame, threshold: Decimal = Decimal(1000)
) -> DataFrame:
    """Compute each store's daily cash balance, depositing the full balance whenever it reaches ``threshold``.

    Each balance depends on the previous day's deposit, so a store's daily totals are folded in date order.
    The fold copies its result array at every step, so it runs over chunks of days first and then within each chunk.
    """
    cash_flows = union_all(
        [
            filter_drawer_rows(payments).selectExpr(
                *STORE_DAY_KEY, "IF(method = 'Cash', pay_amt, NULL) AS cash"
            ),
            filter_drawer_rows(payouts).selectExpr(*STORE_DAY_KEY, "-line_amt AS cash"),
        ]
    )
    daily_cash = cash_flows.groupBy(*STORE_DAY_KEY).agg(*exprs(day_cash=total("cash")))
    store_history = daily_cash.groupBy("store").agg(
        *exprs(days="sort_array(collect_list(struct(dt, day_cash)))")
    )

    def apply_deposit(balance: str) -> str:
        return cast_money(f"IF({balance} >= {Decimal(threshold):f}, 0, {balance})")

    def explode_with_opening_balance(
        items: str, initial_balance: str, next_balance: str
    ) -> str:
        balances = f"aggregate({items}, array({initial_balance}), (so_far, step) -> array_append(so_far, {next_balance}))"
        return f"inline(slice(arrays_zip({items}, {balances}), 1, size({items})))"

    previous_balance = "element_at(so_far, -1)"
    chunks = f"transform(sequence(1, size(days), {_RUN_DAYS}), start -> slice(days, start, {_RUN_DAYS}))"
    balance_after_chunk = f"aggregate(step, {previous_balance}, (held, day) -> {apply_deposit('held + day.day_cash')})"
    balance_after_day = apply_deposit(f"{previous_balance} + step.day_cash")
    schedule = (
        store_history.selectExpr("store", f"{chunks} AS runs")
        .selectExpr(
            "store",
            f"{explode_with_opening_balance('runs', cast_money('0'), balance_after_chunk)} AS (days, opening)",
        )
        .selectExpr(
            "store",
            f"{explode_with_opening_balance('days', 'opening', balance_after_day)} AS (day, opening)",
        )
        .select("store", "day.dt", "opening", "day.day_cash")
    )
    closing_balance = apply_deposit("opening + day_cash")
    return schedule.select(
        "*",
        *exprs(
            deposit=cast_money(f"opening + day_cash - {closing_balance}"),
            closing=closing_balance,
        ),
    )
