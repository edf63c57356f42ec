"""Jobs that build relational tables from the nested current entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adreport.folders import materialize, scratch_scope
from adreport.functions.text import url_host, url_scheme
from adreport.operators.hierarchy import look_up
from adreport.operators.json_tree import json_leaves
from adreport.operators.keys import union_all
from adreport.operators.shaping import build_child_table, flatten, with_currency_amounts
from adreport.sinks.warehouse import Warehouse, replace, save_table
from adreport.sources.tables import Tables
from adreport.streams import AD_ACCOUNTS, AD_SETS, ADS, CAMPAIGNS

# Ad set array-of-struct fields. Each becomes a child table named after its last path segment.
_AD_SET_ARRAYS = ("frequency_caps", "promotion.conversion_events", "targets.age_ranges")


def ad_hierarchy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ad dimension: every current ad with its ad set, campaign and account.

    Ads with an unmatched foreign key are kept, with nulls for the missing parents and ``is_complete`` false.
    """
    tables = Tables(spark, data_dir)
    ads = tables.current(ADS).selectExpr(
        "id AS ad_id",
        "name AS ad_name",
        "status AS ad_status",
        "ad_set_id",
        "coalesce(ad_account_id, account_id) AS account_id",
    )
    parent_lookups = {
        "ad_set": (AD_SETS, "asset_format", "campaign_id"),
        "campaign": (CAMPAIGNS, "objective"),
        "account": (AD_ACCOUNTS, "currency_code"),
    }
    for level, (stream, *fields) in parent_lookups.items():
        fields += [f"name AS {level}_name", f"true AS has_{level}"]
        ads = look_up(ads, f"{level}_id", tables.current(stream), *fields)
    dimension = ads.selectExpr(
        "ad_id",
        "ad_name",
        "ad_status",
        "ad_set_id",
        "ad_set_name",
        "asset_format",
        "campaign_id",
        "campaign_name",
        "objective",
        "account_id",
        "account_name",
        "currency_code",
        "coalesce(has_ad_set AND has_campaign AND has_account, false) AS is_complete",
    )
    return save_table(dimension, output_dir, "ad_hierarchy")


def flatten_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write flattened accounts, ad sets and ads, and return the ad sets' bids, budgets and targeting."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir).commit(
        *(
            replace(
                f"flat_{stream.name}",
                with_currency_amounts(flatten(tables.current(stream))),
            )
            for stream in (AD_ACCOUNTS, AD_SETS, ADS)
        )
    )
    return warehouse.read("flat_ad_sets").select(
        "id",
        "campaign_id",
        "bid_micro_amount",
        "bid_amount",
        "budget__micro_amount",
        "budget__amount",
        "budget__type",
        "budget__currency",
        "promotion__promotion_goal",
        "promotion__promotion_target_id",
        "targets__language",
        "targets__geo_targets",
        "targets__platforms",
    )


@scratch_scope()
def ad_set_child_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the frequency caps, conversion events and age ranges of ad sets as three child tables."""
    current_ad_sets = Tables(spark, data_dir).current(AD_SETS)
    ad_sets = materialize(
        current_ad_sets.selectExpr("id AS ad_set_id", *_AD_SET_ARRAYS)
    )
    array_cols = ad_sets.columns[1:]
    age_renames = {"min": "age_min", "max": "age_max"}
    warehouse = Warehouse(spark, output_dir).commit(
        *(
            replace(
                f"ad_set_{name}",
                build_child_table(ad_sets, name, "ad_set_id").withColumnsRenamed(
                    age_renames
                ),
            )
            for name in array_cols
        )
    )
    return union_all(
        warehouse.read(f"ad_set_{name}").selectExpr(
            "ad_set_id", f"'{name}' AS child", "* EXCEPT (ad_set_id)"
        )
        for name in array_cols
    )


def geo_target_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each ad set's free-form geo-targeting JSON into one row per path and value."""
    ad_sets = Tables(spark, data_dir).current(AD_SETS)
    return json_leaves(
        ad_sets.selectExpr("id AS ad_set_id", "targets.geo_targets"), "geo_targets"
    )


def ad_tracking_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the third-party tracking URLs of current ads with their scheme and host."""
    ads = Tables(spark, data_dir).current(ADS).withColumnRenamed("id", "ad_id")
    return build_child_table(ads, "third_party_tracking", "ad_id", "account_id").select(
        "ad_id",
        "position",
        "account_id",
        "measurement_partner",
        "url",
        url_scheme("url").alias("scheme"),
        url_host("url").alias("host"),
        url_scheme("url").eqNullSafe("https").alias("is_secure"),
    )
