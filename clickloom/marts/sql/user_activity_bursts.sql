-- uses: keyed_events
with paced as (
    select *, epoch_us(event_timestamp_utc) as micros,
        count(*) over (partition by user_pseudo_id order by micros range between current row and 59999999 following)
            as burst,
        (micros - lag(micros) over (partition by user_pseudo_id order by micros)) / 1e6 as gap
    from keyed_events
    where user_pseudo_id is not null
)
select user_pseudo_id, count(*) as events, count(*) filter (event_name = 'page_view') as pageviews,
    count(distinct event_date_dt) as active_days, max(burst) as peak_events_60s, median(gap) as median_gap_sec,
    pageviews >= 50 and count(*) filter (is_conversion or engagement_time_msec > 0) = 0 as is_suspect
from paced
group by user_pseudo_id
