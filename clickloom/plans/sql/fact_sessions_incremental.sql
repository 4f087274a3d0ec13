-- Each row as the last run that took it computed it.
with run_0 as (
    select *, date '2021-03-28' as run_date
    from {fact_sessions through 20210328}
), run_1 as (
    select *, date '2021-04-04' as run_date
    from {fact_sessions through 20210404}
    where session_key in (
        select session_key from {keyed_events through 20210404}
        where event_date_dt >= date '2021-04-04' - 7)
), run_2 as (
    select *, date '2021-04-11' as run_date
    from {fact_sessions through 20210411}
    where session_key in (
        select session_key from {keyed_events through 20210411}
        where event_date_dt >= date '2021-04-11' - 7)
)
select user_pseudo_id, ga_session_id, session_key, traffic_key, landing_page_key, session_start_ts, session_end_ts,
    session_start_date, events, pageviews, engagement_time_ms, conversions, transactions, revenue,
    engaged_session_flag, run_date
from (from run_0 union all from run_1 union all from run_2)
qualify run_date = max(run_date) over (partition by session_key)
