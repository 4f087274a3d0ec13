-- uses: merged_event_fact
select event_id, event_name, event_date_dt, event_timestamp_utc, user_key, session_key, geo_key, traffic_key,
    page_key, is_conversion, engagement_time_msec, run_date
from merged_event_fact
