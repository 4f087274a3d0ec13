-- uses: accepted
with copies as (select * exclude (listed) from accepted),
payloads as (select * exclude (table_suffix, shard_date, event_server_timestamp_offset) from copies)
select event_id, count(*) as copies, count(distinct a) as distinct_copies,
    (select count(distinct p) from payloads p where p.event_id = a.event_id) as distinct_payloads,
    min(shard_date) as first_shard, max(shard_date) as last_shard
from copies a
group by event_id
having count(*) > 1
