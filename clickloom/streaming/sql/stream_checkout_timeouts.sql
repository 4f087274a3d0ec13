-- uses: events
select event_id, user_pseudo_id, ga_session_id, event_timestamp_utc as checkout_ts,
    event_timestamp_utc + interval 30 minute as deadline_ts
from events c
where event_name = 'begin_checkout' and user_pseudo_id is not null
    and c.event_timestamp_utc + interval 30 minute < (select max(event_timestamp_utc) from events)
    and not exists (
        select 1 from events p
        where p.event_name = 'purchase' and p.user_pseudo_id = c.user_pseudo_id
            and p.event_timestamp_utc between c.event_timestamp_utc and c.event_timestamp_utc + interval 30 minute)
