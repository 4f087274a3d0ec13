"""Explicit schemas for the exports. Schemas are never inferred, so a field missing from a shard reads as null."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()


def _struct(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


KEY_VALUES = ArrayType(
    _struct(
        key=TEXT,
        value=_struct(
            string_value=TEXT, int_value=LONG, float_value=DOUBLE, double_value=DOUBLE
        ),
    )
)

LIFETIME_VALUE = _struct(revenue=DOUBLE, currency=TEXT)

DEVICE = _struct(
    category=TEXT,
    mobile_brand_name=TEXT,
    mobile_model_name=TEXT,
    mobile_marketing_name=TEXT,
    mobile_os_hardware_model=TEXT,
    operating_system=TEXT,
    operating_system_version=TEXT,
    vendor_id=TEXT,
    advertising_id=TEXT,
    language=TEXT,
    is_limited_ad_tracking=TEXT,
    time_zone_offset_seconds=LONG,
    web_info=_struct(browser=TEXT, browser_version=TEXT),
)

ECOMMERCE = _struct(
    total_item_quantity=LONG,
    purchase_revenue_in_usd=DOUBLE,
    purchase_revenue=DOUBLE,
    refund_value_in_usd=DOUBLE,
    refund_value=DOUBLE,
    shipping_value_in_usd=DOUBLE,
    shipping_value=DOUBLE,
    tax_value_in_usd=DOUBLE,
    tax_value=DOUBLE,
    unique_items=LONG,
    transaction_id=TEXT,
)

ITEM = _struct(
    item_id=TEXT,
    item_name=TEXT,
    item_variant=TEXT,
    item_brand=TEXT,
    item_category=TEXT,
    item_category2=TEXT,
    item_category3=TEXT,
    item_category4=TEXT,
    item_category5=TEXT,
    price_in_usd=DOUBLE,
    price=DOUBLE,
    quantity=LONG,
    item_revenue=DOUBLE,
    item_revenue_in_usd=DOUBLE,
    item_refund=DOUBLE,
    item_refund_in_usd=DOUBLE,
    coupon=TEXT,
    affiliation=TEXT,
    location_id=TEXT,
    item_list_id=TEXT,
    item_list_name=TEXT,
    item_list_index=TEXT,
    promotion_id=TEXT,
    promotion_name=TEXT,
    creative_name=TEXT,
    creative_slot=TEXT,
)

# Daily and intraday event exports. `table_suffix` identifies each row's source shard.
EVENTS = _struct(
    event_date=TEXT,
    event_timestamp=LONG,
    event_name=TEXT,
    event_params=KEY_VALUES,
    event_previous_timestamp=LONG,
    event_value_in_usd=DOUBLE,
    event_bundle_sequence_id=LONG,
    event_server_timestamp_offset=LONG,
    user_id=TEXT,
    user_pseudo_id=TEXT,
    privacy_info=_struct(analytics_storage=TEXT, ads_storage=TEXT),
    user_properties=KEY_VALUES,
    user_first_touch_timestamp=LONG,
    user_ltv=LIFETIME_VALUE,
    device=DEVICE,
    geo=_struct(
        continent=TEXT,
        sub_continent=TEXT,
        country=TEXT,
        region=TEXT,
        metro=TEXT,
        city=TEXT,
    ),
    app_info=_struct(
        id=TEXT,
        version=TEXT,
        install_store=TEXT,
        firebase_app_id=TEXT,
        install_source=TEXT,
    ),
    traffic_source=_struct(name=TEXT, medium=TEXT, source=TEXT),
    stream_id=TEXT,
    platform=TEXT,
    event_dimensions=_struct(hostname=TEXT),
    ecommerce=ECOMMERCE,
    items=ArrayType(ITEM),
    table_suffix=TEXT,
)

# Daily user export. Each shard contains only the users whose data changed that day.
USER_SNAPSHOTS = _struct(
    pseudo_user_id=TEXT,
    stream_id=TEXT,
    user_id=TEXT,
    first_touch_timestamp=LONG,
    last_touch_timestamp=LONG,
    user_properties=KEY_VALUES,
    predictions=_struct(
        purchase_score_7d=DOUBLE, churn_score_7d=DOUBLE, revenue_28d_in_usd=DOUBLE
    ),
    audiences=ArrayType(_struct(id=LONG, name=TEXT, membership_start_timestamp=LONG)),
    user_ltv=LIFETIME_VALUE,
    table_suffix=TEXT,
)

# Archived shards as newline-delimited JSON, one row per line of text.
EXPORT_LINES = _struct(line_id=LONG, file_name=TEXT, line=TEXT)

# Manually maintained list of EU member states.
EU_COUNTRIES = _struct(country=TEXT, joined_on=DateType())
