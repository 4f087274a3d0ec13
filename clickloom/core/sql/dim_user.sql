-- uses: stg_users, events
select user_pseudo_id, user_key,
    (select e.user_id from events e where e.user_pseudo_id = u.user_pseudo_id and e.user_id is not null
        order by e.user_id in ('', 'undefined'), e.event_timestamp_utc desc, e.event_id desc limit 1) as user_id,
    first_seen_ts, last_seen_ts, first_seen_ts::date as first_seen_date, last_seen_ts::date as last_seen_date,
    device_category_latest, os_latest, country_latest, region_latest, city_latest
from stg_users u
