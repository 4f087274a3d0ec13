-- uses: keyed_events
select country, region, city, geo_key, arg_max(nullif(geo_continent, ''), turn) as continent,
    arg_max(nullif(geo_sub_continent, ''), turn) as sub_continent, arg_max(nullif(geo_metro, ''), turn) as metro,
    min(event_timestamp_utc) as first_seen_ts, max(event_timestamp_utc) as last_seen_ts,
    count(*) as events_observed, count(distinct user_pseudo_id) as users_observed
from keyed_events
group by all
