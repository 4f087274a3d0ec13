-- uses: live_events
select date_trunc('hour', event_timestamp_utc) as window_start,
    date_trunc('hour', event_timestamp_utc) + interval 1 hour as window_end, event_name, count(*) as events,
    count(*) - count(user_pseudo_id) as events_without_user, count(*) - count(ga_session_id) as events_without_session
from live_events
group by all
