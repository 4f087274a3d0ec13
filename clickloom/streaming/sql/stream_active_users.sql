-- uses: live_events
select window_start, window_start + interval 30 minute as window_end, count(distinct user_pseudo_id) as active_users,
    count(distinct user_pseudo_id) filter (event_name = 'purchase') as purchasing_users
from (
    select *, time_bucket(interval 5 minute, event_timestamp_utc) - to_minutes(5 * unnest(range(6))) as window_start
    from live_events
    where user_pseudo_id is not null
)
group by window_start
