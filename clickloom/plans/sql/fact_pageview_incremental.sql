-- Each row as the last run that took it computed it.
with run_0 as (
    select *, date '2021-03-28' as run_date
    from {fact_pageview through 20210328}
), run_1 as (
    select *, date '2021-04-04' as run_date
    from {fact_pageview through 20210404}
    where user_key in (
        select user_key from {keyed_events through 20210404}
        where event_name = 'page_view' and event_date_dt >= date '2021-04-04' - 14)
), run_2 as (
    select *, date '2021-04-11' as run_date
    from {fact_pageview through 20210411}
    where user_key in (
        select user_key from {keyed_events through 20210411}
        where event_name = 'page_view' and event_date_dt >= date '2021-04-11' - 14)
)
select event_id, user_pseudo_id, ga_session_id, event_date_dt, page_key, view_number_in_session, time_on_page_sec,
    time_from_first_pageview_sec, is_entrance, is_exit, run_date
from (from run_0 union all from run_1 union all from run_2)
qualify run_date = max(run_date) over (partition by event_id)
