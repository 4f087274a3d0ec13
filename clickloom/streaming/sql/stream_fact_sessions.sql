-- uses: keyed_events
select user_pseudo_id, ga_session_id, min(event_timestamp_utc) as session_start_ts,
    max(event_timestamp_utc) as session_end_ts,
    date_sub('second', min(event_timestamp_utc), max(event_timestamp_utc)) as session_duration_sec, count(*) as events,
    count(*) filter (event_name = 'page_view') as pageviews, count(*) filter (is_conversion) as conversions,
    arg_min(event_name, turn) as first_event_name, arg_max(event_name, turn) as last_event_name
from keyed_events
where user_pseudo_id is not null and ga_session_id is not null
group by user_pseudo_id, ga_session_id
