-- uses: keyed_events
select event_id, user_pseudo_id, ga_session_id, event_timestamp_utc, event_date_dt, page_location, page_referrer,
    page_title, hash(user_pseudo_id, ga_session_id, page_location, page_referrer, page_title) as sk_page,
    hash(event_date_dt) as date_key, user_key, session_key, device_key, geo_key, traffic_key,
    page_key, page_domain, canonical_path as page_path, page_query_clean,
    row_number() over visit as view_number_in_session, lead(event_timestamp_utc) over visit as next_pageview_ts,
    min(event_timestamp_utc) over (partition by user_key) as user_first_pageview_ts,
    date_sub('second', event_timestamp_utc, next_pageview_ts) as time_on_page_sec,
    date_sub('second', user_first_pageview_ts, event_timestamp_utc) as time_from_first_pageview_sec,
    view_number_in_session = 1 as is_entrance, next_pageview_ts is null as is_exit
from keyed_events
where event_name = 'page_view'
window visit as (partition by session_key order by turn)
