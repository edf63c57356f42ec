"""Registry of batch and streaming jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adreport.models import campaigns, click_rate, delivery, reach, rejection
from adreport.plans import (
    budgets,
    creatives,
    entities,
    exports,
    fetch,
    history,
    incremental,
    mapping,
    merge,
    page_quality,
    paging,
    performance,
    refresh,
    reports,
    requests,
    resume,
    sync,
    table_quality,
    targeting,
)
from adreport.sinks.warehouse import Warehouse
from adreport.streaming import monitors, spend, upserts
from adreport.streams import AD_REPORT, AD_SETS, ADS, PAGE_SCHEMA, Stream

# Each job takes a SparkSession and a data directory, and returns a DataFrame.
BATCH_JOBS = {
    job.__name__: job
    for job in (
        sync.full_sync,
        sync.sync_ad_accounts,
        sync.sync_campaigns,
        sync.sync_ad_sets,
        sync.sync_ads,
        sync.sync_ads_daily_report,
        sync.sync_campaign_daily_report,
        sync.sync_selected_catalog,
        exports.sync_to_json_lines,
        exports.sync_to_packed_warehouse,
        exports.sync_configured_export,
        exports.extract_page_records,
        fetch.sync_declared_stream,
        resume.append_landed_records,
        merge.upsert_landed_entities,
        merge.upsert_landed_reports,
        merge.compact_report_history,
        refresh.full_refresh_entities,
        refresh.replace_report_windows,
        incremental.incremental_entity_sync,
        incremental.sync_from_saved_state,
        incremental.state_bookmarks,
        incremental.incremental_list_requests,
        mapping.stream_map_mask_accounts,
        mapping.stream_map_split_ads,
        mapping.record_hook_campaigns,
        requests.sync_config_check,
        requests.list_request_manifest,
        requests.report_request_manifest,
        requests.batched_report_requests,
        requests.custom_child_requests,
        requests.account_sync_freshness,
        paging.broken_page_chains,
        paging.continuation_requests,
        paging.missing_requests,
        paging.page_chain_walk,
        page_quality.exact_metric_values,
        page_quality.record_violations,
        page_quality.schema_drift,
        page_quality.normalize_column_names,
        table_quality.metric_violations,
        table_quality.report_scope_violations,
        table_quality.orphan_entities,
        table_quality.report_day_gaps,
        table_quality.approx_field_profile,
        reports.scoped_report_extract,
        reports.ad_report_long,
        reports.campaign_report_wide,
        reports.enriched_campaign_days,
        reports.metric_rollup,
        reports.reconcile_ads_to_campaigns,
        reports.purchase_order_statement,
        entities.ad_hierarchy,
        entities.flatten_entities,
        entities.ad_set_child_tables,
        entities.geo_target_values,
        entities.ad_tracking_links,
        targeting.targeting_bridge,
        targeting.targeting_performance,
        targeting.competing_ad_sets,
        targeting.similar_audience_search,
        history.snapshot_diff,
        history.ad_set_history,
        history.report_restatements,
        history.spend_as_of_close,
        history.conversion_lag_curve,
        performance.campaign_ratios,
        performance.rolling_campaign_metrics,
        performance.top_ads_per_account,
        performance.delivery_funnels,
        performance.spend_anomalies,
        performance.approx_delivering_ads,
        performance.approx_cpm_quantiles,
        budgets.lifetime_budget_pacing,
        budgets.daily_budget_overspend,
        budgets.delivery_outside_flight,
        creatives.creative_fatigue,
        creatives.creative_families,
        reach.monthly_reach_estimate,
        click_rate.click_rate_model,
        delivery.campaign_delivery_forecast,
        rejection.ad_rejection_model,
        campaigns.spend_response_curves,
        campaigns.campaign_segments,
    )
}


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job's input schema, start function, result reader and static entity streams."""

    schema: StructType
    start: Callable[..., StreamingQuery]
    result: Callable[[Warehouse], DataFrame]
    entities: tuple[Stream, ...] = ()


STREAMING_JOBS = {
    "report_upsert": StreamingJob(
        PAGE_SCHEMA, upserts.upsert_reports, upserts.report_figures
    ),
    "entity_upsert": StreamingJob(
        PAGE_SCHEMA, upserts.upsert_entities, upserts.entity_states
    ),
    "landing_health": StreamingJob(
        PAGE_SCHEMA, monitors.monitor_landing, monitors.landing_health
    ),
    "chain_completion": StreamingJob(
        PAGE_SCHEMA, monitors.monitor_chains, monitors.chain_states
    ),
    "parent_report_lag": StreamingJob(
        PAGE_SCHEMA, monitors.monitor_report_lag, monitors.listing_states
    ),
    "account_daily_totals": StreamingJob(
        AD_REPORT.log_schema, spend.total_account_days, spend.account_days
    ),
    "budget_alerts": StreamingJob(
        AD_REPORT.log_schema, spend.watch_budgets, spend.budget_alerts, (ADS, AD_SETS)
    ),
}
