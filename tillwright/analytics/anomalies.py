"""Per-store anomaly detection models for drawers.

Each model joins a few per-store aggregates back to the drawers, so no single task has to hold all of a store's drawers.
"""

from pyspark.sql import DataFrame

from tillwright.functions.frames import join_lookup, union_all
from tillwright.functions.money import safe_divide, total
from tillwright.functions.sql import array, exprs, literal, named_struct
from tillwright.operators.selection import filter_drawer_rows
from tillwright.schemas import ACTION_CODES, DRAWER_KEY
from tillwright.session import checkpointed

# Drawer features, each a (numerator, denominator) pair of expressions over the summary columns.
FEATURES = {
    "cash_share": ("cash_amount", "total_payment"),
    "debit_share": ("debit_amount", "total_payment"),
    "credit_share": ("credit_amount", "total_payment"),
    "coupon_share": ("coupon", "total_payment"),
    "payout_share": ("-payout", "total_payment"),
    "tax_share": ("tax1 + tax2", "total_payment"),
    **{f"{action}_rate": (f"{action}_count", "num_txn") for action in ACTION_CODES},
    "reversed_share": ("abs(refund_amount) + abs(void_amount)", "total_payment"),
    "struck_off_share": ("abs(delete_amount) + abs(discount_amount)", "total_payment"),
}


def expected_cash_model(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Fit each store's cash per transaction by least squares and flag drawers short by more than twice the RMSE."""
    events = union_all(
        [
            invoices.selectExpr(*DRAWER_KEY, "true AS is_sale"),
            payments.where("method = 'Cash'").select(*DRAWER_KEY, "pay_amt"),
        ]
    )
    totals = (
        filter_drawer_rows(events)
        .groupBy(*DRAWER_KEY)
        .agg(*exprs(num_txn="count_if(is_sale)", cash_amount=total("pay_amt")))
    )
    drawers = checkpointed(totals.where("num_txn > 0"))

    slope = safe_divide("sum(cash_amount * num_txn)", "sum(pow(num_txn, 2))")
    fitted = join_lookup(
        drawers, drawers.groupBy("store").agg(*exprs(cash_per_txn=slope)), ["store"]
    ).selectExpr(
        "*",
        "cash_per_txn * num_txn AS expected_cash",
        "cash_per_txn * num_txn - cash_amount AS shortfall",
    )
    store_rmse = fitted.groupBy("store").agg(
        *exprs(spread="sqrt(avg(pow(shortfall, 2)))")
    )
    return join_lookup(fitted, store_rmse, ["store"]).selectExpr(
        *drawers.columns,
        "cash_per_txn",
        "expected_cash",
        "shortfall > greatest(0.01, 2 * spread) AS is_short",
    )


def drawer_anomaly_scores(
    summary: DataFrame,
    prior_drawers: float = 10.0,
    threshold: float = 6.0,
    max_ratio: float = 2.0,
    max_weight: int = 100,
) -> DataFrame:
    """Score how far each drawer's mix of tenders, payouts, tax and actions deviates from its store's baseline.

    Each feature is compared with the store's leave-one-out mean and variance, so an outlier cannot mask itself by
    inflating the variance. Drawers are weighted by transaction count, since low-volume drawers are noisier, and a
    chain-wide prior worth ``prior_drawers`` drawers stabilises the estimates for new and small stores. Weights are
    capped at ``max_weight`` because day-to-day variation remains at any volume. Features are clipped to
    ``[-max_ratio, max_ratio]`` because a mistyped amount can produce an extreme ratio.

    ``score`` is the root mean square of the features' z-scores, about 1 for a typical drawer. ``reason`` is the
    feature with the largest absolute z-score, reported with its unclipped value (``observed``), expected value
    (``usual``) and ``z_score``. ``is_unusual`` is true when that absolute z-score exceeds ``threshold``.
    """
    observed = {
        name: safe_divide(numer, f"greatest(abs({denom}), 1)")
        for name, (numer, denom) in FEATURES.items()
    }
    bound = f"double('{max_ratio}')"
    clipped = {
        name: f"greatest(-{bound}, least({bound}, {ratio}))"
        for name, ratio in observed.items()
    }
    weight = f"least(greatest(num_txn, 1), {max_weight})"
    features = exprs(weight=weight, observed=named_struct(observed), **clipped)
    drawers = checkpointed(summary.select(*DRAWER_KEY, "num_txn", *features))
    moments = {
        f"{name}_sums": named_struct(
            first=f"sum(weight * {name})", second=f"sum(weight * pow({name}, 2))"
        )
        for name in FEATURES
    }
    store_stats = checkpointed(
        drawers.groupBy("store").agg(
            *exprs(drawers="count(*)", weights="sum(weight)", **moments)
        )
    )
    chain_stats = store_stats.agg(
        *exprs(**{name: _pooled_stats(f"{name}_sums") for name in FEATURES})
    ).first()

    deviations = join_lookup(drawers, store_stats, ["store"]).select(
        *DRAWER_KEY,
        "num_txn",
        *exprs(
            features=array(
                _score_deviation(name, *chain_stats[name], prior_drawers)
                for name in FEATURES
            )
        ),
    )
    sum_squares = " + ".join(
        f"pow(features[{i}].z_score, 2)" for i in range(len(FEATURES))
    )
    scored = deviations.select(
        "*",
        *exprs(
            score=f"sqrt(({sum_squares}) / {len(FEATURES)})",
            worst="array_max(features)",
        ),
    )
    return scored.selectExpr(
        *DRAWER_KEY,
        "num_txn",
        "score",
        *(f"worst.{field}" for field in ("reason", "observed", "usual", "z_score")),
        f"worst.distance > {threshold!r}D AS is_unusual",
    )


def _pooled_stats(sums_col: str) -> str:
    """Build the SQL for a feature's chain-wide mean and pooled within-store variance at unit weight (one transaction)."""
    sum_sq_dev = f"sum({sums_col}.second - pow({sums_col}.first, 2) / weights)"
    return named_struct(
        mean=f"coalesce(sum({sums_col}.first) / sum(weights), 0)",
        variance=f"greatest(try_divide({sum_sq_dev}, sum(drawers - 1)), 1e-6)",
    )


def _score_deviation(
    name: str, chain_mean: float, chain_variance: float, prior_weight: float
) -> str:
    loo_sum = f"({name}_sums.first - weight * {name})"
    loo_sum_sq = f"({name}_sums.second - weight * pow({name}, 2))"
    total_weight = f"(weights - weight + {prior_weight!r}D)"
    mean = f"(({loo_sum} + {prior_weight * chain_mean!r}D) / {total_weight})"
    sum_sq_dev = (
        f"greatest({loo_sum_sq} - try_divide(pow({loo_sum}, 2), weights - weight), 0)"
    )
    variance = f"({sum_sq_dev} + {prior_weight * chain_variance!r}D) / (greatest(drawers - 2, 0) + {prior_weight!r}D)"
    z_score = (
        f"({name} - {mean}) / sqrt({variance} * (1 / weight + 1 / {total_weight}))"
    )
    observed = f"observed.{name}"
    return named_struct(
        distance=f"abs({z_score})",
        reason=literal(name),
        observed=observed,
        usual=mean,
        z_score=z_score,
    )
