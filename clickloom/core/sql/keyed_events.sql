-- uses: events, page_url_canonical, traffic_channels
-- Staged events with their cleaned labels, conformed keys, canonical page, channel and place in time.
with labelled as (
    select *, clean(device_category) as category, clean(device_operating_system) as os,
        clean(device_operating_system_version) as os_version, clean(device_web_browser) as browser,
        clean(device_web_browser_version) as browser_version,
        clean(geo_country) as country, clean(geo_region) as region, clean(geo_city) as city,
        clean(traffic_source_source) as source, clean(traffic_source_medium) as medium,
        clean(traffic_campaign) as campaign, clean(traffic_content) as content, clean(traffic_term) as term,
        event_timestamp_utc::date as utc_date
    from events
)
select e.*, hash(user_pseudo_id) as user_key, hash(user_pseudo_id, ga_session_id) as session_key,
    hash(category, os, os_version, browser, browser_version) as device_key, hash(country, region, city) as geo_key,
    hash(source, medium, campaign, content, term) as traffic_key,
    u.page_key, u.page_domain, u.page_path as canonical_path, u.page_query_clean, c.channel_grouping,
    event_name in ('purchase', 'generate_lead', 'sign_up') as is_conversion,
    row_number() over (order by event_timestamp_utc, event_id) as turn
from labelled e
left join page_url_canonical u using (page_location)
join traffic_channels c using (source, medium, campaign, term)
