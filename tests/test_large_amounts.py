"""Sums must stay exact when they exceed the range of the decimal type used for individual amounts."""

import random
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from adreport.functions import totals
from adreport.streams import METRICS
from tests.support.tables import (
    utc_datetime,
    make_log_row,
    make_report_log_row,
    write_tables,
)

HUGE_AMOUNT = 6 * 10**19
# Maps each job to an output column and its expected maximum, given 20 days of very large metric values.
EXPECTED_MAX_VALUES = {
    "metric_rollup": ("clicks", 20 * HUGE_AMOUNT),
    "campaign_ratios": ("click_rate", 1),
    "rolling_campaign_metrics": ("spend_7d", 7 * HUGE_AMOUNT),
    "top_ads_per_account": ("clicks", 20 * HUGE_AMOUNT),
    "purchase_order_statement": ("spend_to_date", 18 * HUGE_AMOUNT),
    "spend_as_of_close": ("closed_spend", 18 * HUGE_AMOUNT),
    "conversion_lag_curve": ("final_total", 20 * HUGE_AMOUNT),
    "delivery_funnels": ("total", 20 * HUGE_AMOUNT),
    "targeting_performance": ("clicks", 20 * HUGE_AMOUNT),
    "creative_fatigue": ("clicks", 7 * HUGE_AMOUNT),
    "spend_anomalies": ("median_spend", HUGE_AMOUNT),
    "campaign_segments": ("click_rate", 1),
    "reconcile_ads_to_campaigns": ("ads_clicks", HUGE_AMOUNT),
    "lifetime_budget_pacing": ("spend_to_date", 19 * HUGE_AMOUNT),
    "delivery_outside_flight": ("impressions", 20 * HUGE_AMOUNT),
}


@pytest.fixture(scope="module")
def results(start_jobs, tmp_path_factory):
    def generate_report_rows(entity_id):
        for day in range(1, 21):
            metrics = dict.fromkeys(METRICS, HUGE_AMOUNT) | {
                "SPEND": HUGE_AMOUNT + day if day < 20 else -HUGE_AMOUNT
            }
            for fetched_at in (f"2025-03-{day + 1:02d}", "2025-06-01"):
                yield make_report_log_row(
                    entity_id, f"2025-03-{day:02d}", metrics, fetched=fetched_at
                )

    flight = {
        "start_time": utc_datetime("2025-01-01"),
        "end_time": utc_datetime("2025-02-01"),
    }
    ad_set_fields = {
        "budget": {"type": "LIFETIME", "micro_amount": 1},
        "targets": {"genre_ids": ["g"]},
        **flight,
    }
    tables = {
        "ad_report_records": list(generate_report_rows("d1")),
        "campaign_report_records": list(generate_report_rows("c1")),
        "ad_records": [make_log_row(id="d1", ad_set_id="s1", assets={"asset_id": "x"})],
        "ad_set_records": [make_log_row(id="s1", campaign_id="c1", **ad_set_fields)],
    }
    return start_jobs(write_tables(tmp_path_factory.mktemp("huge"), **tables))


@pytest.mark.parametrize("job", EXPECTED_MAX_VALUES)
def test_job_sums_large_amounts_without_overflow(results, job):
    column, expected = EXPECTED_MAX_VALUES[job]
    assert max(row[column] for row in results[job].result()) == pytest.approx(
        expected, rel=1e-12
    )


def test_totals_arithmetic_matches_high_precision_decimals(spark):
    rng = random.Random(1)
    amounts = [
        Decimal(f"{rng.randint(-(10**n), 10**n) * 9 // 10}e-18")
        for n in [1, 18, 19, 38] * 150
    ]
    rng.shuffle(amounts)
    rows = [(i // 3, *pair) for i, pair in enumerate(zip(amounts[::2], amounts[1::2]))]
    grouped = spark.createDataFrame(
        rows, "id int, a decimal(38,18), b decimal(38,18)"
    ).groupBy("id")
    exprs = (
        "a",
        totals.add("a", "b"),
        totals.multiply(-3, "a"),
        totals.abs_diff("a", "b"),
    )
    grouped = grouped.agg(*totals.subtotals("a", "b"))
    with localcontext(prec=60):
        for group_id, is_less, a_as_double, *actual_totals in grouped.select(
            "id", F.expr("a < b"), *totals.totals_as_doubles("a"), *map(F.expr, exprs)
        ).collect():
            a, b = (
                sum(row[column] for row in rows if row[0] == group_id)
                for column in (1, 2)
            )
            assert [sum(total) for total in actual_totals] == [
                a,
                a + b,
                -3 * a,
                abs(a - b),
            ]
            assert (is_less, a_as_double) == (
                a < b,
                pytest.approx(float(a), rel=1e-15, abs=0),
            )
