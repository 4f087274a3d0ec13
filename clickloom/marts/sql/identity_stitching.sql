-- uses: events
with recursive links as (
    select distinct user_pseudo_id as device, user_id as account
    from events
    where user_pseudo_id is not null and user_id not in ('', 'undefined')
), reaches (device, other) as (
    select distinct user_pseudo_id, user_pseudo_id from events where user_pseudo_id is not null
    union
    select r.device, b.device from reaches r join links a on a.device = r.other join links b on b.account = a.account
), first_seen as (
    select user_pseudo_id as other, min(event_timestamp_utc) as moment from events group by 1
)
select r.device as user_pseudo_id, min(other) as person_id, count(distinct other) as devices,
    count(distinct account) as accounts, min(moment) as person_first_seen_ts
from reaches r join first_seen using (other) left join links l on l.device = other
group by r.device
