with taken as (
    select event_id, event_date_dt, event_name, platform, geo_country
    from {events through 20210411}
    where event_date_dt >= date '2021-04-11' - 3
)
from taken
union all
select event_id, event_date_dt, event_name, null, null
from {events through 20210408}
where event_id not in (select event_id from taken)
