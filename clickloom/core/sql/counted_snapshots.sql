-- The one snapshot row that counts per user and shard.
select *, try_strptime(table_suffix, '%Y%m%d')::date as snapshot_date
from user_snapshots
where regexp_full_match(table_suffix, '[0-9]{8}') and snapshot_date is not null
qualify row_number() over (partition by pseudo_user_id, table_suffix order by last_touch_timestamp desc nulls last) = 1
