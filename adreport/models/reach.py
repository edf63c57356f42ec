"""Estimate unique monthly reach from daily reach.

Daily reach is not additive because listeners overlap across days. This module uses the negative binomial
model from media planning: impressions are randomly distributed over an audience of N people, at a mean
rate of x per person. If individual rates follow a gamma distribution with relative variance s (the
dispersion, stored as ``spread``), reach is N * (1 - (1 + s * x) ** (-1 / s)). Daily frequency determines
x and N, and the same formula then gives monthly reach. Dispersion cannot be inferred from reports, so it
is fitted to a listener panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adreport.folders import materialize
from adreport.operators.keys import join_on
from adreport.sources.tables import Tables
from adreport.streams import AD_SETS, CAMPAIGN_REPORT

# Candidate dispersion values. The first corresponds to a homogeneous audience.
_DISPERSION_GRID = (1e-9, *(2 ** (step / 2) for step in range(-4, 13)))

_REACH_FRACTION = "-expm1(-log1p(spread * x) / spread)"
# Solves x = frequency * reach fraction by Newton's method, converging to the root from above.
_DAILY_RATE = f"""aggregate(sequence(1, 40), daily_frequency, (x, step) -> coalesce(x - try_divide(
    x - daily_frequency * {_REACH_FRACTION}, 1 - daily_frequency * (1 - {_REACH_FRACTION}) / (1 + spread * x)), x))"""

# Maximum impressions per person in a 31-day month under an ad set's strictest frequency cap.
_MONTHLY_CAP = """array_min(transform(
    filter(frequency_caps, cap -> cap.frequency_period > 0 AND cap.max_impressions > 0),
    cap -> double(cap.max_impressions) * ceil(
        31 / map('DAY', 1, 'WEEK', 7, 'MONTH', 31)[upper(cap.frequency_unit)] / cap.frequency_period)))"""


def _monthly_caps(monthly_stats: DataFrame, ad_sets: DataFrame) -> DataFrame:
    """Return the maximum impressions per person for each campaign and month, or null if uncapped."""
    total_cap = F.expr("IF(count(cap) = count(*), sum(cap), NULL) AS cap")
    flights = (
        ad_sets.selectExpr(
            "campaign_id",
            "trunc(start_time, 'month') AS first_month",
            "trunc(end_time - INTERVAL 1 MICROSECOND, 'month') AS last_month",
            f"{_MONTHLY_CAP} AS cap",
        )
        .groupBy("campaign_id", "first_month", "last_month")
        .agg(total_cap)
    )
    return (
        join_on(flights, monthly_stats.select("campaign_id", "month"), ["campaign_id"])
        .filter(
            "month BETWEEN coalesce(first_month, month) AND coalesce(last_month, month)"
        )
        .groupBy("campaign_id", "month")
        .agg(total_cap)
    )


def _monthly_reach_bounds(tables: Tables) -> DataFrame:
    """Compute daily averages and lower and upper reach bounds per campaign and month."""
    monthly_stats = materialize(
        tables.metrics(CAMPAIGN_REPORT, "IMPRESSIONS", "REACH")
        .filter("impressions > 0")
        .selectExpr(
            "entity_id AS campaign_id",
            "month",
            "double(impressions) AS impressions",
            "double(IF(reach > 0, least(reach, impressions), NULL)) AS reach",
        )
        .groupBy("campaign_id", "month")
        .agg(
            F.expr("count(*) AS report_rows"),
            F.expr("sum(impressions) AS impressions"),
            F.expr("max(reach) AS best_day"),
            F.expr("sum(coalesce(reach, impressions)) AS reach_ceiling"),
            F.expr("avg(IF(reach IS NULL, NULL, impressions)) AS daily_impressions"),
            F.expr("avg(reach) AS daily_reach"),
        )
    )
    lower_bound = (
        "least(greatest(best_day, impressions / cap, 1), reach_ceiling) AS reach_floor"
    )
    with_caps = monthly_stats.join(
        _monthly_caps(monthly_stats, tables.current(AD_SETS)),
        ["campaign_id", "month"],
        "left",
    )
    return materialize(
        with_caps.selectExpr(
            "*", "daily_impressions / daily_reach AS daily_frequency", lower_bound
        )
    )


def _with_estimated_reach(monthly_stats: DataFrame, dispersion: Column) -> DataFrame:
    # With no repeat impressions within a day, the audience is too large to estimate.
    audience_size = (
        f"IF(daily_frequency > 1.000001, daily_impressions / {_DAILY_RATE}, NULL)"
    )
    raw_estimate = f"IF(audience IS NULL, impressions, audience * {_REACH_FRACTION})"
    clamped_estimate = f"IF(best_day IS NULL, NULL, least(greatest({raw_estimate}, reach_floor), reach_ceiling))"
    return (
        monthly_stats.withColumn("spread", dispersion)
        .withColumn("audience", F.expr(audience_size))
        .withColumn("x", F.expr("impressions / audience"))
        .withColumn("estimated_reach", F.expr(clamped_estimate))
    )


def panel_reach(exposures: DataFrame) -> DataFrame:
    """Compute ``panel_reach`` per campaign and month by summing each listener's maximum weight.

    Rows with any null value or a non-positive weight are excluded.
    """
    valid_df = (
        exposures.dropna()
        .filter("weight > 0")
        .withColumn("month", F.trunc("exposed_at", "month"))
    )
    listeners = valid_df.groupBy("campaign_id", "month", "listener_id").agg(
        F.max("weight").alias("weight")
    )
    return listeners.groupBy("campaign_id", "month").agg(
        F.expr("sum(double(weight)) AS panel_reach")
    )


def _fit_dispersion(monthly_stats: DataFrame, exposures: DataFrame) -> float:
    """Grid-search the dispersion that minimizes mean absolute log error against panel reach.

    Falls back to the smallest candidate if there is no matching panel data.
    """
    labeled_df = monthly_stats.filter("best_day IS NOT NULL").join(
        panel_reach(exposures), ["campaign_id", "month"]
    )
    by_dispersion = _with_estimated_reach(
        labeled_df, F.explode(F.lit(list(_DISPERSION_GRID)))
    ).groupBy("spread")
    errors = by_dispersion.agg(
        F.expr("round(avg(abs(ln(estimated_reach / panel_reach))), 6) AS error")
    )
    best_fit = errors.orderBy("error", "spread").first()
    return best_fit.spread if best_fit else _DISPERSION_GRID[0]


def monthly_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique reach and average frequency per campaign and month.

    ``reach_floor`` is the lower bound implied by the peak daily reach and the frequency caps.
    ``reach_ceiling`` is the upper bound, which assumes no listener overlap across days. A month with
    no daily reach data gets these bounds but no estimate.

    A single dispersion parameter, shared by all campaigns, is fitted to ``panel_exposures``. Without
    that table the audience is assumed to be homogeneous, which underestimates reach.
    """
    tables = Tables(spark, data_dir)
    monthly_stats = _monthly_reach_bounds(tables)
    return _with_estimated_reach(
        monthly_stats, F.lit(_fit_dispersion(monthly_stats, tables.panel()))
    ).selectExpr(
        "campaign_id",
        "month",
        "report_rows",
        "impressions",
        "reach_floor",
        "reach_ceiling",
        "estimated_reach",
        "impressions / estimated_reach AS estimated_frequency",
    )
