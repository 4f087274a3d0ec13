-- uses: sessions, fact_order
with acquired as (
    select user_pseudo_id, date_trunc('week', session_start_date)::date as cohort_week, channel_grouping
    from sessions
    qualify row_number() over (partition by user_pseudo_id order by session_start_ts, ga_session_id) = 1
), user_weeks as (
    select *, unnest(generate_series(0, ((select max(session_start_date) from sessions) - cohort_week) // 7))::int
        as week_number
    from acquired
), weeks as (
    select cohort_week, channel_grouping, week_number, count(distinct w.user_pseudo_id) as cohort_users,
        count(order_key) as orders, coalesce(sum(revenue), 0) as revenue
    from user_weeks w
    left join fact_order o
        on o.user_pseudo_id = w.user_pseudo_id and date_trunc('week', order_date) = cohort_week + 7 * week_number
    group by all
)
select *, sum(revenue) over (partition by cohort_week, channel_grouping order by week_number) / cohort_users
    as cumulative_revenue_per_user
from weeks
