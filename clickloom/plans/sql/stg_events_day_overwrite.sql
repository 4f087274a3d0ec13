with settled as {events through 20210407},
provisional as {events over intraday_events},
arrived as (
    select event_id, event_date_dt
    from {events through 20210411}
    where event_date_dt >= date '2021-04-08'
), before as (
    select event_id, event_date_dt from settled
    union all
    select event_id, event_date_dt from provisional anti join settled using (event_id)
    where event_date_dt >= date '2021-04-08'
), after as (
    from arrived union all from before anti join arrived using (event_date_dt)
)
select event_date_dt, event_date_dt in (select event_date_dt from arrived) as replaced,
    count(before.event_id) as rows_before, count(after.event_id) as rows_after,
    count(*) filter (after.event_id is null) as removed, count(*) filter (before.event_id is null) as added
from before full join after using (event_date_dt, event_id)
group by event_date_dt
