-- uses: events
with usage as (
    select user_pseudo_id, event_name, date_trunc('week', event_date_dt)::date as week_start, count(*) as events
    from events
    where user_pseudo_id is not null
    group by all
), described as (
    select *, list(week_start) over (partition by user_pseudo_id, event_name) as weeks from usage
)
select week_start, event_name, sum(events)::bigint as events, count(*) as users,
    count(*) filter (week_start = list_min(weeks)) as first_time_users,
    count(*) filter (list_contains(weeks, week_start - 7)) as repeat_users,
    count(*) / (select count(distinct user_pseudo_id) from usage u where u.week_start = d.week_start) as adoption_rate,
    (select count(distinct user_pseudo_id) from usage u
        where u.event_name = d.event_name and u.week_start <= d.week_start) as cumulative_users
from described d
where event_name not in ('session_start', 'first_visit', 'scroll')
group by week_start, event_name
