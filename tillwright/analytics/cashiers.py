"""Cashier scorecards and groups of cashiers who shared drawers."""

from pyspark.sql import DataFrame

from tillwright.analytics.components import connected_components
from tillwright.functions.dates import trunc_month, trunc_week
from tillwright.functions.frames import join_lookup, union_all
from tillwright.functions.money import safe_divide, total
from tillwright.functions.sql import exprs
from tillwright.operators.actions import IS_REVERSAL
from tillwright.operators.ordering import with_rank
from tillwright.schemas import CASHIER
from tillwright.session import checkpointed
from tillwright.sources.inputs import Tills

_HAS_TILL_AND_CASHIER = "ws IS NOT NULL AND emp IS NOT NULL"


def cashier_scorecard(tills: Tills) -> DataFrame:
    """Aggregate monthly payments, payouts and reversals per cashier, ranked within each store by reversal rate."""
    events = union_all(
        [
            tills.payments.select(*CASHIER, "pay_amt"),
            tills.payouts.select(*CASHIER, "line_amt"),
            tills.invoices.selectExpr(*CASHIER, "true AS is_sale"),
            tills.action_log.selectExpr(
                *CASHIER, f"{IS_REVERSAL} AS is_reversal", "affected_amt"
            ),
        ]
    )
    shift_totals = (
        events.where(_HAS_TILL_AND_CASHIER)
        .groupBy(*CASHIER)
        .agg(
            *exprs(
                num_txn="count_if(is_sale)",
                pay_amt="sum(pay_amt)",
                line_amt="sum(line_amt)",
                reversals="count_if(is_reversal)",
                reversal_amount="sum(IF(is_reversal, abs(affected_amt), NULL))",
            )
        )
    )
    monthly_totals = shift_totals.groupBy(
        "store", *exprs(month=trunc_month("dt")), "emp"
    ).agg(
        *exprs(
            drawers="count(*)",
            num_txn="sum(num_txn)",
            total_payment=total("pay_amt"),
            payout=f"-{total('line_amt')}",
            reversals="sum(reversals)",
            reversal_amount=total("reversal_amount"),
            reversal_rate=safe_divide("sum(reversals)", "sum(num_txn)"),
        )
    )
    return with_rank(
        monthly_totals, "reversal_rate", within=["store", "month"], name="store_rank"
    )


def shared_drawer_crews(payments: DataFrame, payouts: DataFrame) -> DataFrame:
    """Find crews per store and week: connected components of cashiers who handled cash in the same drawers."""
    cash_rows = union_all(
        [payments.where("method = 'Cash'").select(*CASHIER), payouts.select(*CASHIER)]
    )
    # An edge from each cashier to the drawer's lowest cashier ID connects them all without generating every pair.
    drawer_cashiers = checkpointed(
        cash_rows.where(_HAS_TILL_AND_CASHIER)
        .distinct()
        .select(
            "store",
            "emp",
            *exprs(
                week_start=trunc_week("dt"),
                first="min(emp) OVER (PARTITION BY store, dt, ws)",
            ),
        )
    )
    week_key = ["store", "week_start"]
    nodes = drawer_cashiers.groupBy(*week_key, *exprs(node="emp")).agg(
        *exprs(drawers="count_if(emp = first)")
    )
    members = checkpointed(
        connected_components(
            nodes,
            drawer_cashiers.selectExpr(*week_key, "emp AS a", "first AS b"),
            week_key,
        )
    )
    crews = members.groupBy(*week_key, "component").agg(
        *exprs(crew="min(node)", crew_size="count(*)", crew_drawers="sum(drawers)")
    )
    joined = join_lookup(members, crews, [*week_key, "component"])
    return joined.selectExpr(
        *week_key, "node AS emp", "crew", "crew_size", "crew_drawers"
    )
