-- uses: events, event_days
with daily as (
    select event_name, event_date_dt, count(event_id) as events
    from (select distinct event_name from events) cross join event_days
    left join events using (event_name, event_date_dt)
    group by all
), compared as (
    select *, case when count(*) over before = 14 then avg(events) over before end as baseline_mean,
        case when count(*) over before = 14 then stddev_samp(events) over before end as baseline_stddev
    from daily
    window before as (partition by event_name order by event_date_dt rows between 14 preceding and 1 preceding)
)
select *, round((events - baseline_mean) / nullif(baseline_stddev, 0), 6) as z_score,
    coalesce(abs(z_score) > 3 or baseline_stddev = 0 and events <> baseline_mean, false) as is_anomaly
from compared
