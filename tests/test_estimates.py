"""Test that approximations are close to exact results and models beat naive baselines on holdout data."""

import math
import shutil
import zlib
from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adreport.models import campaigns, click_rate, delivery, reach, rejection
from adreport.plans import performance, table_quality
from adreport.streams import ENTITY_STREAMS, STRING
from tests.support.tables import (
    SCHEMAS,
    assert_same_rows,
    utc_datetime,
    make_log_row,
    make_report_log_row,
    query,
    read_table,
    collect_rows,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def large_dir(sample_root):
    return str(sample_root / "sf0.1")


def assert_close_counts(actual, expected, approx_column, *keys):
    exact_counts = {
        tuple(row[key] for key in keys): row.pop(approx_column) for row in expected
    }
    for row in actual:
        assert row.pop(approx_column) == pytest.approx(
            exact_counts[tuple(row[key] for key in keys)], rel=0.03
        )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", ["odd_dir", "large_dir"])
def test_approx_delivering_ads_matches_distinct_count_at_every_cube_level(
    spark, request, folder
):
    input_dir = request.getfixturevalue(folder)
    expected = query(
        input_dir,
        """SELECT ['account_month', 'account', 'month', 'total'][1 + grouping(account_id, month)] AS level,
            account_id, month, count(*) AS report_rows, count(DISTINCT entity_id) AS delivering_ads
        FROM ad_days WHERE impressions > 0 GROUP BY CUBE (account_id, month)""",
    )
    actual = collect_rows(performance.approx_delivering_ads(spark, input_dir))
    assert_close_counts(actual, expected, "delivering_ads", "account_id", "month")


def test_approx_field_profile_matches_exact_profile(spark, data_dir):
    expected = []
    for stream in ENTITY_STREAMS:
        rows = query(data_dir, f"FROM {stream.name.replace('ad_accounts', 'accounts')}")
        for field in (field for field in stream.declared if field.dataType == STRING):
            values = [row[field.name] for row in rows if row[field.name] is not None]
            expected.append(
                {
                    "stream_name": stream.name,
                    "field_name": field.name,
                    "row_count": len(rows),
                    "null_count": len(rows) - len(values),
                    "blank_count": sum(not value.strip(" ") for value in values),
                    "max_length": max(map(len, values), default=None),
                    "distinct_values": len(set(values)),
                }
            )
    actual = collect_rows(table_quality.approx_field_profile(spark, data_dir))
    assert_close_counts(
        actual, expected, "distinct_values", "stream_name", "field_name"
    )


def test_approx_cpm_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact_rows = query(
        data_dir,
        """SELECT currency_code, asset_format, list_sort(list(spend / impressions * 1000)) AS costs
        FROM linked_ad_days WHERE spend > 0 AND impressions > 0 GROUP BY ALL""",
    )
    cpms_by_group = {
        (row["currency_code"], row["asset_format"]): row["costs"] for row in exact_rows
    }
    for row in collect_rows(performance.approx_cpm_quantiles(spark, data_dir)):
        cpms = cpms_by_group.pop((row["currency_code"], row["asset_format"]))
        assert row["report_rows"] == len(cpms)
        for percentile in (10, 50, 90, 99):
            rank = math.ceil(percentile / 100 * len(cpms))
            allowed_cpms = cpms[max(rank - 2, 0) : rank + 1]
            assert any(math.isclose(row[f"p{percentile}"], cpm) for cpm in allowed_cpms)
    assert not cpms_by_group


def copy_with_scaled_future(data_dir, target_dir, table, cutoff):
    """Copy the input tables, scaling clicks by 2 and impressions by 4 in ``table`` from ``cutoff`` onward."""
    tables = {name: read_table(data_dir, name) for name in SCHEMAS}
    future_rows = (
        row
        for row in tables[table]
        if row["start_time"] and row["start_time"] >= utc_datetime(cutoff)
    )
    for entry in (
        entry
        for row in future_rows
        for entry in row["stats"] or ()
        if entry and entry["field_value"]
    ):
        entry["field_value"] *= {"CLICKS": 2, "IMPRESSIONS": 4}.get(
            entry["field_type"], 1
        )
    return write_tables(target_dir, **tables)


def test_click_rate_model_beats_global_rate_baseline(spark, large_dir):
    scored_pdf = click_rate.click_rate_model(spark, large_dir).toArrow().to_pandas()
    (baseline,) = query(
        large_dir,
        """SELECT sum(clicks) / sum(impressions) AS rate FROM ad_days
        WHERE day < '2025-11-15' AND impressions > 0 AND clicks BETWEEN 0 AND impressions""",
    )

    def weighted_squared_error(predicted):
        return (
            scored_pdf.impressions
            * (scored_pdf.clicks / scored_pdf.impressions - predicted) ** 2
        ).sum()

    assert weighted_squared_error(
        scored_pdf.predicted_rate
    ) < 0.5 * weighted_squared_error(baseline["rate"])


def test_click_rate_model_scores_every_holdout_row(spark, odd_dir):
    scored_rows = collect_rows(click_rate.click_rate_model(spark, odd_dir))
    assert all(0 <= row.pop("predicted_rate") <= 1 for row in scored_rows)
    holdout_sql = """SELECT entity_id, start_time, end_time, impressions, clicks FROM ad_days
        WHERE day >= '2025-11-15' AND impressions > 0 AND clicks BETWEEN 0 AND impressions"""
    assert_same_rows(scored_rows, query(odd_dir, holdout_sql))


def test_click_rate_model_does_not_leak_future_data(spark, sample_dir, tmp_path):
    input_dirs = sample_dir, copy_with_scaled_future(
        sample_dir, tmp_path, "ad_report_records", "2025-11-15"
    )
    original_df, scaled_df = (
        click_rate.click_rate_model(spark, path).drop("impressions", "clicks")
        for path in input_dirs
    )
    assert_same_rows(scaled_df, collect_rows(original_df))


def test_forecast_beats_previous_week_mean_baseline(spark, large_dir):
    forecast_pdf = (
        delivery.campaign_delivery_forecast(spark, large_dir).toArrow().to_pandas()
    )
    errors = (
        forecast_pdf.filter(like="impressions")
        .sub(forecast_pdf.actual_impressions, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_impressions < 0.7 * errors.baseline_impressions


def test_forecast_covers_seven_days_per_active_campaign(spark, data_dir):
    forecast_rows = collect_rows(delivery.campaign_delivery_forecast(spark, data_dir))
    assert all(0 <= row.pop("forecast_impressions") < math.inf for row in forecast_rows)
    expected_sql = """
        SELECT campaign_id, day, coalesce(sum(impressions), 0) AS actual_impressions, baseline_impressions
        FROM (
            SELECT campaign_id, sum(impressions) / 7 AS baseline_impressions,
                DATE '2025-12-01' + unnest(range(7))::INT AS day
            FROM campaign_days d WHERE d.day BETWEEN '2025-11-24' AND '2025-11-30' GROUP BY campaign_id
        ) LEFT JOIN campaign_days USING (campaign_id, day)
        GROUP BY ALL"""
    assert_same_rows(forecast_rows, query(data_dir, expected_sql))


def test_forecast_does_not_leak_future_data(spark, sample_dir, tmp_path):
    input_dirs = sample_dir, copy_with_scaled_future(
        sample_dir, tmp_path, "campaign_report_records", "2025-12-01"
    )
    original_df, scaled_df = (
        delivery.campaign_delivery_forecast(spark, path) for path in input_dirs
    )
    assert_same_rows(
        scaled_df.drop("actual_impressions"),
        collect_rows(original_df.drop("actual_impressions")),
    )


def test_rejection_model_auc_exceeds_threshold(spark, large_dir):
    scored_rows = collect_tuples(
        rejection.ad_rejection_model(spark, large_dir), "rejected", "risk"
    )
    rejected_scores = np.array([risk for label, risk in scored_rows if label is True])
    accepted_scores = np.array([risk for label, risk in scored_rows if label is False])
    assert (1 + np.sign(rejected_scores[:, None] - accepted_scores).mean()) / 2 > 0.85


def test_rejection_risk_uses_only_creative_features_with_single_class_training_data(
    spark, tmp_path
):
    ads = [
        make_log_row(
            id="old",
            status="ACTIVE",
            created_at=utc_datetime("2025-01-01"),
            tagline="calm",
        ),
        make_log_row(
            id="new",
            status="REJECTED",
            created_at=utc_datetime("2025-11-01"),
            tagline="calm",
            delivery="OFF",
        ),
        make_log_row(id="undated", status="PENDING", tagline="calm"),
        make_log_row(id=""),
    ]
    scored_rows = collect_tuples(
        rejection.ad_rejection_model(spark, write_tables(tmp_path, ad_records=ads)), "*"
    )
    assert [row[:2] for row in scored_rows] == [
        ("", None),
        ("new", True),
        ("undated", None),
    ]
    assert scored_rows[1][2] == scored_rows[2][2] and all(
        0 < row[2] < 1 for row in scored_rows
    )


def test_campaign_segments_form_compact_clusters(spark, large_dir):
    segments_pdf = campaigns.campaign_segments(spark, large_dir).toArrow().to_pandas()
    features = segments_pdf.drop(columns=["campaign_id", "segment"])
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(segments_pdf.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (
        distances[np.arange(len(segments_pdf)), segments_pdf.segment].sum()
        < 0.5 * (scaled.to_numpy() ** 2).sum()
    )
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() > 0.98


def test_every_delivering_campaign_is_assigned_a_segment(spark, odd_dir):
    rows = collect_rows(campaigns.campaign_segments(spark, odd_dir))
    assert all(row.pop("segment") in range(6) for row in rows)
    expected_sql = """SELECT campaign_id, ln(sum(impressions)) AS log_impressions,
            sum(clicks) / sum(impressions) AS click_rate, sum(completes) / sum(impressions) AS complete_rate,
            sum(page_views) / sum(impressions) AS visit_rate
        FROM campaign_days GROUP BY ALL HAVING sum(impressions) > 0"""
    assert_same_rows(rows, query(odd_dir, expected_sql))


def test_monthly_reach_estimate_matches_simulated_reach(spark, tmp_path):
    rng = np.random.default_rng(5)
    report_rows = []
    true_reach = {}
    for audience_size in (2_000, 20_000, 100_000):
        daily_exposures = [
            rng.integers(audience_size, size=rng.integers(2_500, 3_500))
            for _ in range(30)
        ]
        true_reach[str(audience_size)] = len(np.unique(np.concatenate(daily_exposures)))
        for day, listener_ids in enumerate(daily_exposures, start=1):
            metrics = {
                "IMPRESSIONS": len(listener_ids),
                "REACH": len(np.unique(listener_ids)),
            }
            report_rows.append(
                make_report_log_row(str(audience_size), f"2025-04-{day:02}", metrics)
            )
    estimates_df = reach.monthly_reach_estimate(
        spark, write_tables(tmp_path, campaign_report_records=report_rows)
    )
    assert dict(
        collect_tuples(estimates_df, "campaign_id", "estimated_reach")
    ) == pytest.approx(true_reach, rel=0.05)


def test_panel_reach_calibration_generalizes_to_holdout_campaigns(
    spark, large_dir, tmp_path
):
    calibration_rows = []
    weights = Counter()
    holdout_reach = Counter()
    for row in read_table(large_dir, "panel_exposures"):
        if None in row.values() or zlib.crc32(row["campaign_id"].encode()) % 2:
            calibration_rows.append(row)
        elif row["weight"] > 0:
            listener_key = (
                row["campaign_id"],
                row["exposed_at"].date().replace(day=1),
                row["listener_id"],
            )
            weights[listener_key] = max(weights[listener_key], row["weight"])
    for (campaign_id, month, _), weight in weights.items():
        holdout_reach[campaign_id, month] += weight
    pq.write_table(
        pa.Table.from_pylist(calibration_rows), tmp_path / "panel_exposures.parquet"
    )
    for table in ("campaign_report_records", "ad_set_records"):
        shutil.copy(f"{large_dir}/{table}.parquet", tmp_path)

    estimates_df = reach.monthly_reach_estimate(spark, str(tmp_path)).where(
        "estimated_reach IS NOT NULL"
    )
    log_errors = [
        math.log(estimate / holdout_reach[campaign_id, month])
        for campaign_id, month, estimate in collect_tuples(
            estimates_df, "campaign_id", "month", "estimated_reach"
        )
        if (campaign_id, month) in holdout_reach
    ]
    assert (
        len(log_errors) > 100
        and abs(np.median(log_errors)) < 0.15
        and np.median(np.abs(log_errors)) < 0.33
    )


def test_frequency_caps_raise_reach_only_if_all_active_ad_sets_are_capped(
    spark, tmp_path
):
    caps = [{"frequency_unit": "MONTH", "frequency_period": 1, "max_impressions": 4}]
    ad_sets = [
        make_log_row(id="s1", campaign_id="capped", frequency_caps=caps),
        make_log_row(
            id="s2", campaign_id="capped", end_time=utc_datetime("2025-04-01")
        ),
        make_log_row(id="s3", campaign_id="open", frequency_caps=caps),
        make_log_row(
            id="s4",
            campaign_id="open",
            end_time=utc_datetime("2025-04-01") + timedelta(1),
        ),
    ]
    metrics = {"IMPRESSIONS": 300, "REACH": 100}
    report_rows = [
        make_report_log_row(name, f"2025-04-1{day}", metrics)
        for name in ("capped", "open")
        for day in range(10)
    ]
    input_dir = write_tables(
        tmp_path, campaign_report_records=report_rows, ad_set_records=ad_sets
    )
    estimates_df = reach.monthly_reach_estimate(spark, input_dir)
    assert collect_tuples(
        estimates_df, "campaign_id", "reach_floor", "round(estimated_reach)"
    ) == [
        ("capped", 750, 750),
        ("open", 100, 106),
    ]


def test_monthly_reach_stays_within_bounds(spark, data_dir):
    rows = collect_rows(
        reach.monthly_reach_estimate(spark, data_dir).where(
            "estimated_reach IS NOT NULL"
        )
    )
    assert rows
    for row in rows:
        assert (
            0
            < row["reach_floor"]
            <= row["estimated_reach"]
            <= row["reach_ceiling"]
            <= row["impressions"]
        )
