with arrivals as (
    select source_table, stream_id, make_timestamp(micros) as moment,
        try_strptime(table_suffix, '%Y%m%d')::date as shard
    from (
        select 'raw_events', stream_id, event_timestamp, table_suffix from raw_events union all
        select 'intraday_events', stream_id, event_timestamp, table_suffix from intraday_events union all
        select 'user_snapshots', stream_id, last_touch_timestamp, table_suffix from user_snapshots
    ) feeds (source_table, stream_id, micros, table_suffix)
    where regexp_full_match(table_suffix, '[0-9]{8}') and shard is not null
)
select source_table, stream_id, max(moment) filter (moment <= timestamp '2021-04-13') as latest_ts,
    date_sub('second', latest_ts, timestamp '2021-04-13') as age_seconds,
    coalesce(age_seconds > 86400, true) as is_stale, min(shard) as first_shard, max(shard) as last_shard,
    max(shard) - min(shard) + 1 - count(distinct shard) as missing_days
from arrivals
group by source_table, stream_id
