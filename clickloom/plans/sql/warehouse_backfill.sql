-- uses: events
with refreshed as (
    select *
    from {deliveries over export_with_archive}
    where shard_date >= date '2021-01-20' and event_date_dt is not null
    qualify row_number() over (
        partition by event_id order by table_suffix desc, event_server_timestamp_offset desc nulls last,
        from_archive, listed) = 1
)
select event_date_dt, count(*) as events, count(*) filter (from_archive) as archive_events,
    count(distinct user_pseudo_id) as users, count(distinct user_pseudo_id || ' ' || ga_session_id) as sessions,
    (select count(*) from events e where e.event_date_dt = r.event_date_dt) as events_before
from refreshed r
group by event_date_dt
