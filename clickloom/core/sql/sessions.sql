-- uses: keyed_events
-- The session fact with each session's channel.
with totals as (
    select session_key, min(turn) as opening, min(turn) filter (event_name = 'page_view') as landing,
        max(event_timestamp_utc) as session_end_ts, count(*) as events,
        count(*) filter (event_name = 'page_view') as pageviews,
        sum(engagement_time_msec)::bigint as engagement_time_ms, count(*) filter (is_conversion) as conversions,
        count(distinct param_transaction_id) filter (event_name = 'purchase' and param_transaction_id <> '')
            as transactions,
        coalesce(sum(ecommerce_purchase_revenue) filter (event_name = 'purchase'), 0) as revenue,
        max(ga_session_number) as session_number
    from keyed_events
    where user_pseudo_id is not null and ga_session_id is not null
    group by session_key
)
select o.user_pseudo_id, o.ga_session_id, t.session_key, o.user_key, hash(o.utc_date) as date_key, o.device_key,
    o.geo_key, o.traffic_key, l.page_key as landing_page_key, o.event_timestamp_utc as session_start_ts, session_end_ts,
    date_sub('second', o.event_timestamp_utc, session_end_ts) as session_duration_sec, o.utc_date as session_start_date,
    events, pageviews, engagement_time_ms, conversions, transactions, revenue,
    case when engagement_time_ms >= 10000 or pageviews > 1 or conversions > 0 then true
        when engagement_time_ms is not null then false end as engaged_session_flag,
    session_number, o.device_category, o.device_operating_system as device_os,
    o.device_operating_system_version as device_os_version, o.device_web_browser as browser,
    o.device_web_browser_version as browser_version, o.geo_country, o.geo_region, o.geo_city,
    o.traffic_source_source as traffic_source, o.traffic_source_medium as traffic_medium, o.traffic_campaign,
    o.traffic_content, o.traffic_term, nullif(regexp_extract(l.page_location, 'https?://([^/]+)', 1), '') as lp_host,
    l.page_path as lp_path, l.page_title as lp_title, o.channel_grouping
from totals t
join keyed_events o on o.turn = t.opening
left join keyed_events l on l.turn = t.landing
