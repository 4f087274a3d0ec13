-- uses: events
with active as (
    select distinct user_pseudo_id, date_trunc('week', event_date_dt)::date as week from events
    where user_pseudo_id is not null
), user_weeks as (
    select *, unnest(generate_series(0, ((select max(event_date_dt) from events) - cohort_week) // 7))::int
        as week_number
    from (select user_pseudo_id, min(week) as cohort_week from active group by 1)
)
select cohort_week, week_number, count(*) as cohort_users, count(week) as active_users,
    count(week) / count(*) as retention_rate
from user_weeks w left join active a on a.user_pseudo_id = w.user_pseudo_id and week = cohort_week + 7 * week_number
group by all
