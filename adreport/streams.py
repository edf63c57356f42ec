"""The six record streams of the advertising API: their schemas, keys, parents and metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

# Daily report metrics, in the order they are listed in a request.
METRICS = (
    "CLICKS",
    "FIRST_QUARTILES",
    "IMPRESSIONS",
    "MIDPOINTS",
    "SPEND",
    "REACH",
    "VIDEO_VIEWS",
    "THIRD_QUARTILES",
    "LEADS",
    "STARTS",
    "PURCHASES",
    "REVENUE",
    "PAGE_VIEWS",
    "ADD_TO_CART",
    "COMPLETES",
    "AVERAGE_ORDER_VALUE",
    "RETURN_ON_AD_SPEND",
    "CUSTOMER_ACQUISITION_COST",
    "COST_PER_LEAD",
    "START_CHECKOUT",
    "SIGN_UPS",
    "PRODUCTS",
)

# Distinct counts and ratios cannot be meaningfully summed across days or entities.
NON_ADDITIVE_METRICS = (
    "REACH",
    "AVERAGE_ORDER_VALUE",
    "RETURN_ON_AD_SPEND",
    "CUSTOMER_ACQUISITION_COST",
    "COST_PER_LEAD",
)
ADDITIVE_METRICS = tuple(name for name in METRICS if name not in NON_ADDITIVE_METRICS)

STRING = StringType()
LONG = LongType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(38, 18)
VARIANT = VariantType()


@dataclass(frozen=True)
class _Required:
    """A field that must be present in every object; ``nullable`` allows a JSON null as its value."""

    data_type: DataType
    nullable: bool = False


def _struct(**fields: DataType | _Required) -> StructType:
    return StructType(
        [
            (
                StructField(name, spec.data_type, spec.nullable, {"required": True})
                if isinstance(spec, _Required)
                else StructField(name, spec)
            )
            for name, spec in fields.items()
        ]
    )


def to_storage_type(data_type: DataType) -> DataType:
    """Convert a declared type to its storage type: all fields nullable, variants as JSON strings."""
    if isinstance(data_type, StructType):
        return _struct(
            **{field.name: to_storage_type(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(to_storage_type(data_type.elementType))
    return STRING if data_type == VARIANT else data_type


# Record schemas as declared by the API.
_ACCOUNT_SCHEMA = _struct(
    id=_Required(STRING),
    business_id=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    country_code=STRING,
    industry=STRING,
    website=STRING,
    billing_address=_struct(
        name=STRING,
        street=STRING,
        city=STRING,
        region=STRING,
        postal_code=STRING,
        tax_region=STRING,
    ),
    legal_entity_name=STRING,
    status=STRING,
    status_reason=STRING,
    name=STRING,
    ad_account_role=STRING,
    tax_id=STRING,
    currency_code=STRING,
)
_CAMPAIGN_SCHEMA = _struct(
    id=_Required(STRING),
    name=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    purchase_order=STRING,
    status=STRING,
    objective=STRING,
    delivery_goal_group=STRING,
)
_AD_SET_SCHEMA = _struct(
    id=_Required(STRING),
    name=STRING,
    campaign_id=STRING,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    delivery=STRING,
    status=STRING,
    category=STRING,
    cost_model=STRING,
    asset_format=STRING,
    bid_strategy=STRING,
    bid_micro_amount=LONG,
    pacing=STRING,
    frequency_caps=ArrayType(
        _struct(frequency_unit=STRING, frequency_period=LONG, max_impressions=LONG)
    ),
    budget=_struct(micro_amount=LONG, type=STRING, currency=STRING),
    promotion=_struct(
        promotion_goal=STRING,
        promotion_target_id=STRING,
        conversion_events=ArrayType(
            _struct(tracking_event_type=STRING, window_duration_ms=LONG)
        ),
    ),
    targets=_struct(
        age_ranges=ArrayType(_struct(min=LONG, max=LONG)),
        genders=ArrayType(STRING),
        platforms=ArrayType(STRING),
        geo_targets=VARIANT,
        genre_ids=ArrayType(STRING),
        interest_ids=ArrayType(STRING),
        artist_ids=ArrayType(STRING),
        podcast_episode_topic_ids=ArrayType(STRING),
        language=STRING,
        playlist_ids=ArrayType(STRING),
        placements=ArrayType(STRING),
    ),
)
_AD_SCHEMA = _struct(
    id=_Required(STRING),
    name=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    delivery=STRING,
    ad_set_id=STRING,
    status=STRING,
    reject_reason=STRING,
    ad_preview_url=STRING,
    advertiser_name=STRING,
    call_to_action=_struct(text=STRING, language=STRING, clickthrough_url=STRING),
    assets=_struct(asset_id=STRING, companion_asset_id=STRING, logo_asset_id=STRING),
    tagline=STRING,
    third_party_tracking=ArrayType(_struct(measurement_partner=STRING, url=STRING)),
    ad_account_id=STRING,
)
_STATS_ENTRY_SCHEMA = _struct(
    field_type=_Required(STRING), field_value=_Required(AMOUNT, nullable=True)
)
_DAILY_REPORT_SCHEMA = _struct(
    entity_type=STRING,
    entity_id=_Required(STRING),
    entity_name=STRING,
    entity_status=STRING,
    start_time=_Required(TIMESTAMP),
    end_time=_Required(TIMESTAMP),
    stats=_Required(ArrayType(_STATS_ENTRY_SCHEMA)),
)

RUN_SCHEMA = _struct(
    run_id=LONG,
    ad_account_ids=STRING,
    start_date=STRING,
    end_date=STRING,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
)
PAGE_SCHEMA = _struct(
    page_id=LONG,
    run_id=LONG,
    stream_name=STRING,
    account_id=STRING,
    parent_id=STRING,
    request_token=STRING,
    page_no=IntegerType(),
    fetched_at=TIMESTAMP,
    body=STRING,
)
RESPONSE_SCHEMA = _struct(
    response_id=LONG,
    run_id=LONG,
    url=STRING,
    responded_at=TIMESTAMP,
    status_code=IntegerType(),
    body=STRING,
)
PANEL_SCHEMA = _struct(
    exposure_id=LONG,
    campaign_id=STRING,
    listener_id=LONG,
    exposed_at=TIMESTAMP,
    weight=LONG,
)
LOG_ENVELOPE_SCHEMA = _struct(
    record_id=LONG, run_id=LONG, account_id=STRING, fetched_at=TIMESTAMP
)

REPORT_KEY = ("entity_id", "start_time", "end_time")
# Pages that share this key belong to the same paginated request.
CHAIN_KEY = ("run_id", "stream_name", "account_id", "parent_id")


@dataclass(frozen=True)
class Stream:
    """A record type served by the API.

    ``path`` is relative to the account URL. ``container`` is the response field that holds the
    records, or None for the response itself. ``log_table`` is the append-only table of the
    records loaded so far. A report stream is requested once for each record of its ``parent``.
    ``parameters`` are sent with each request and extend or override the defaults.
    """

    name: str
    path: str
    container: str | None
    declared: StructType
    log_table: str
    parent: Stream | None = None
    entity_type: str | None = None
    keys: tuple[str, ...] = ("id",)
    parameters: tuple[tuple[str, str], ...] = ()

    @property
    def is_report(self) -> bool:
        return self.parent is not None

    @property
    def fields(self) -> list[str]:
        return self.declared.fieldNames()

    @property
    def token_parameter(self) -> str:
        """The query parameter for the pagination token."""
        return "continuation_token" if self.is_report else "offset"

    @property
    def bookmark_field(self) -> str:
        """The cursor field that tracks incremental read progress."""
        return "start_time" if self.is_report else "updated_at"

    @property
    def log_schema(self) -> StructType:
        request_fields = _struct(parent_id=STRING) if self.is_report else ()
        return StructType(
            [*LOG_ENVELOPE_SCHEMA, *request_fields, *to_storage_type(self.declared)]
        )


def define_daily_report(
    name: str, log_table: str, parent: Stream, entity_type: str
) -> Stream:
    """Define the daily report stream for the records of ``parent``."""
    return Stream(
        name,
        "/aggregate_reports",
        "rows",
        _DAILY_REPORT_SCHEMA,
        log_table,
        parent,
        entity_type,
        REPORT_KEY,
    )


AD_ACCOUNTS = Stream("ad_accounts", "", None, _ACCOUNT_SCHEMA, "account_records")
CAMPAIGNS = Stream(
    "campaigns", "/campaigns", "campaigns", _CAMPAIGN_SCHEMA, "campaign_records"
)
AD_SETS = Stream("ad_sets", "/ad_sets", "ad_sets", _AD_SET_SCHEMA, "ad_set_records")
ADS = Stream("ads", "/ads", "ads", _AD_SCHEMA, "ad_records")
AD_REPORT = define_daily_report("ads_daily_report", "ad_report_records", ADS, "AD")
CAMPAIGN_REPORT = define_daily_report(
    "campaign_daily_report", "campaign_report_records", CAMPAIGNS, "CAMPAIGN"
)

ENTITY_STREAMS = (AD_ACCOUNTS, CAMPAIGNS, AD_SETS, ADS)
REPORT_STREAMS = (AD_REPORT, CAMPAIGN_REPORT)
STREAMS = ENTITY_STREAMS + REPORT_STREAMS


def get_stream_by_name(name: str, streams: Sequence[Stream] = STREAMS) -> Stream:
    for stream in streams:
        if stream.name == name:
            return stream
    raise ValueError(
        f"unknown stream {name!r}; choose from {[candidate.name for candidate in streams]}"
    )
