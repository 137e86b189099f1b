"""Daily retail sales forecasts per store."""

from pyspark.sql import DataFrame

from tillwright.functions.money import total
from tillwright.functions.sql import exprs
from tillwright.operators.selection import filter_drawer_rows
from tillwright.schemas import STORE_DAY_KEY
from tillwright.session import checkpointed


def daily_retail_sales(payments: DataFrame) -> DataFrame:
    """Sum sales excluding coupons and count payments per store and day."""
    retail_sales = total("pay_amt", where="method IS DISTINCT FROM 'Coupon'")
    return (
        filter_drawer_rows(payments)
        .groupBy(*STORE_DAY_KEY)
        .agg(*exprs(retail_sales=retail_sales, payment_rows="count(*)"))
    )


def forecast_sales(
    history: DataFrame, targets: DataFrame, half_life_days: float = 14.0
) -> DataFrame:
    """Add ``forecast`` to the store-days in ``targets``, fitted on the ``daily_retail_sales`` output in ``history``.

    The forecast is the store's level times a chain-wide weekday factor. Factors come from payment counts and the
    level is a weighted median over the store's full history, so both are robust to mistyped amounts. Weights decay
    exponentially with a half-life of ``half_life_days`` but never reach 0.
    Stores with no history fall back to the median store level.
    """
    weekday_volume = history.groupBy(*exprs(weekday="weekday(dt)")).agg(
        *exprs(payments="avg(payment_rows)")
    )
    factors = _compute_weekday_factors(dict(weekday_volume.collect()))
    factor = f"array({', '.join(f'{value!r}D' for value in factors)})[weekday(dt)]"
    with_age = history.selectExpr(
        "*", "datediff(max(dt) OVER (PARTITION BY store), dt) AS age"
    )
    weight = f"1 + floor(1000 * pow(0.5, age / {float(half_life_days)!r}D))"
    levels = with_age.groupBy("store").agg(
        *exprs(level=f"percentile(retail_sales / {factor}, 0.5, {weight})")
    )
    median_level = levels.selectExpr("percentile_approx(level, 0.5)").scalar()
    with_levels = targets.join(levels, "store", "left").withColumn(
        "middling", median_level
    )
    return with_levels.select(
        *targets.columns, *exprs(forecast=f"coalesce(level, middling, 0) * {factor}")
    )


def forecast_store_sales(payments: DataFrame) -> DataFrame:
    """Backtest the forecast on the last seven days, alongside actual sales and a prior-week ``baseline``."""
    daily_sales = checkpointed(daily_retail_sales(payments))
    with_last_day = daily_sales.withColumn(
        "last_day", daily_sales.selectExpr("max(dt)").scalar()
    )
    history = with_last_day.where("dt <= last_day - 7")
    test_week = with_last_day.where("dt > last_day - 7")
    prior_week = history.where("dt > last_day - 14").selectExpr(
        "store", "dt + 7 AS dt", "retail_sales AS earlier"
    )
    targets = test_week.join(prior_week, list(STORE_DAY_KEY), "left").selectExpr(
        *STORE_DAY_KEY, "retail_sales", "coalesce(earlier, 0) AS baseline"
    )
    return forecast_sales(history, targets)


def _compute_weekday_factors(payments_by_weekday: dict[int, float]) -> list[float]:
    """Return Monday-to-Sunday seasonal factors relative to an average day; weekdays with no history default to 1."""
    mean = (
        sum(sorted(payments_by_weekday.values())) / len(payments_by_weekday)
        if payments_by_weekday
        else 1.0
    )
    return [payments_by_weekday.get(weekday, mean) / mean for weekday in range(7)]
