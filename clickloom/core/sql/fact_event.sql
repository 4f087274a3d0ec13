-- uses: keyed_events
select event_id, event_name, event_date_dt, event_timestamp_utc, event_previous_timestamp_utc, user_pseudo_id,
    ga_session_id, hash(event_date_dt) as date_key, user_key, session_key, device_key, geo_key, traffic_key, page_key,
    page_title, page_location, page_path, page_referrer, content_group, is_conversion, event_value_in_usd,
    engagement_time_msec, traffic_source_source as traffic_source, traffic_source_medium as traffic_medium,
    traffic_source_name as traffic_campaign, device_category, device_operating_system as device_os,
    device_web_browser as browser, geo_country, geo_region, geo_city
from keyed_events
