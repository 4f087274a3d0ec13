-- uses: accepted
-- Staged events with their nested columns. A field of a struct becomes the column struct_field.
select event_id, event_date_dt, event_timestamp_utc,
    make_timestamp(event_previous_timestamp) as event_previous_timestamp_utc,
    event_server_timestamp_offset as event_server_timestamp_offset_us,
    make_timestamp(event_timestamp + event_server_timestamp_offset) as event_server_timestamp_utc,
    make_timestamp(user_first_touch_timestamp) as user_first_touch_timestamp_utc,
    event_name, event_value_in_usd, event_bundle_sequence_id, user_id, user_pseudo_id, ga_session_id,
    param(ga_session_number).int_value as ga_session_number,
    coalesce(param(engagement_time_msec).int_value, round(param(engagement_time_msec).double_value)::bigint)
        as engagement_time_msec,
    param(transaction_id).string_value as param_transaction_id, param(currency).string_value as param_currency_code,
    param_text(currency) as param_currency, param_text(coupon) as param_coupon,
    param_text(affiliation) as param_affiliation, param_text(shipping_tier) as param_shipping_tier,
    param_text(campaign) as traffic_campaign, param_text(content) as traffic_content, param_text(term) as traffic_term,
    param_text(page_host) as page_host, param_text(page_path) as page_path, param_text(page_title) as page_title,
    param_text(page_location) as page_location, param_text(page_referrer) as page_referrer,
    param_text(content_group1) as content_group,
    columns('^device\.(\w+)$') as 'device_\1',
    columns('^device\.web_info\.(\w+)$') as 'device_web_\1',
    columns('^(event_dimensions|geo|app|traffic_source|ecommerce)(?:_info)?\.(\w+)$') as '\1_\2',
    stream_id, platform, table_suffix, user_properties, event_params, items
from (
    select *, unnest(struct_pack(device, event_dimensions, geo, app_info, traffic_source, ecommerce),
        recursive := true, keep_parent_names := true)
    from accepted
)
qualify row_number() over (
    partition by event_id order by table_suffix desc, event_server_timestamp_offset desc nulls last, listed) = 1
