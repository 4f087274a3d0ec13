-- uses: events
with marked as (
    select user_pseudo_id, ga_session_id, event_name, event_timestamp_utc as moment,
        coalesce(moment > lag(moment) over (partition by user_pseudo_id order by moment) + interval 30 minute, true)
            as opens
    from events
    where user_pseudo_id is not null
)
select user_pseudo_id, session_index, min(moment) as start_ts, max(moment) as end_ts, count(*) as events,
    count(*) filter (event_name = 'page_view') as pageviews, count(*) - count(ga_session_id) as untagged_events,
    count(distinct ga_session_id) as exported_sessions
from (select *, count(*) filter (opens) over (partition by user_pseudo_id order by moment) as session_index from marked)
group by all
