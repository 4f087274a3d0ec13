-- uses: merged_event_fact
with stored as (from merged_event_fact),
rebuilt as (
    from {fact_event through 20210411}
), current as (
    select * from rebuilt intersect select * exclude (run_date) from stored
)
select coalesce(rebuilt.event_date_dt, stored.event_date_dt) as event_date_dt,
    count(rebuilt.event_id) as expected_rows,
    count(*) filter (stored.event_id is null) as missing_rows,
    count(*) filter (rebuilt.event_id = stored.event_id and current.event_id is null) as stale_rows,
    count(*) filter (rebuilt.event_id is null) as surplus_rows
from rebuilt
full join stored on stored.event_id = rebuilt.event_id
left join current on current.event_id = rebuilt.event_id
group by 1
