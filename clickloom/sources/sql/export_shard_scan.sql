-- uses: deliveries
select shard_date, count(*) as row_count,
    count(*) filter (event_date_dt is null) as bad_date_rows,
    count(*) filter (event_date_dt < shard_date) as late_rows,
    sum(coalesce(len(event_params), 0))::bigint as param_entries,
    sum(coalesce(len(items), 0))::bigint as item_entries,
    min(event_timestamp_utc) as first_event_ts, max(event_timestamp_utc) as last_event_ts
from deliveries
where shard_date >= date '2021-01-26'
group by shard_date
