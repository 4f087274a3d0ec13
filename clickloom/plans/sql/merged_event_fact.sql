-- Each row as the last run that took it computed it.
with run_0 as (
    select *, date '2021-04-05' as run_date
    from {fact_event through 20210405}
), run_1 as (
    select *, date '2021-04-08' as run_date
    from {fact_event through 20210408}
    where event_date_dt >= date '2021-04-08' - 3
), run_2 as (
    select *, date '2021-04-11' as run_date
    from {fact_event through 20210411}
    where event_date_dt >= date '2021-04-11' - 3
)
select *
from (from run_0 union all from run_1 union all from run_2)
qualify run_date = max(run_date) over (partition by event_id)
