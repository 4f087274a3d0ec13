select *, case when failures = 0 then 'pass' else 'warn' end as status
from (
    select 'raw_events', 'event_date', 'not_null', count(*), count(*) - count(event_date) from raw_events union all
    select 'raw_events', 'event_timestamp', 'not_null', count(*), count(*) - count(event_timestamp)
    from raw_events union all
    select 'raw_events', 'event_name', 'not_null', count(*), count(*) - count(event_name) from raw_events union all
    select 'raw_events', 'user_pseudo_id', 'not_null', count(*), count(*) - count(user_pseudo_id)
    from raw_events union all
    select 'user_snapshots', 'pseudo_user_id', 'not_null', count(*), count(*) - count(pseudo_user_id)
    from user_snapshots union all
    select 'user_snapshots', 'pseudo_user_id', 'unique', count(*),
        (select count(*) from (select pseudo_user_id from user_snapshots
        where pseudo_user_id is not null group by 1 having count(*) > 1)) from user_snapshots
) tests (table_name, column_name, test_name, rows_tested, failures)
