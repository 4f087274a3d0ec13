-- uses: stg_events, stg_items, stg_users
select *, case when failures = 0 then 'pass' else 'warn' end as status
from (
    select 'stg_events', 'event_id', 'not_null', count(*), count(*) - count(event_id) from stg_events union all
    select 'stg_events', 'event_date_dt', 'not_null', count(*), count(*) - count(event_date_dt)
    from stg_events union all
    select 'stg_events', 'event_name', 'not_null', count(*), count(*) - count(event_name) from stg_events union all
    select 'stg_events', 'user_pseudo_id', 'not_null', count(*), count(*) - count(user_pseudo_id)
    from stg_events union all
    select 'stg_items', 'event_id', 'not_null', count(*), count(*) - count(event_id) from stg_items union all
    select 'stg_items', 'event_item_key', 'not_null', count(*), count(*) - count(event_item_key)
    from stg_items union all
    select 'stg_items', 'item_index', 'not_null', count(*), count(*) - count(item_index) from stg_items union all
    select 'stg_users', 'user_key', 'not_null', count(*), count(*) - count(user_key) from stg_users union all
    select 'stg_users', 'user_pseudo_id', 'not_null', count(*), count(*) - count(user_pseudo_id)
    from stg_users union all
    select 'stg_events', 'event_id', 'unique', count(*), (select count(*) from (select event_id from stg_events
        where event_id is not null group by 1 having count(*) > 1)) from stg_events union all
    select 'stg_items', 'event_item_key', 'unique', count(*),
        (select count(*) from (select event_item_key from stg_items
        where event_item_key is not null group by 1 having count(*) > 1)) from stg_items union all
    select 'stg_users', 'user_key', 'unique', count(*), (select count(*) from (select user_key from stg_users
        where user_key is not null group by 1 having count(*) > 1)) from stg_users union all
    select 'stg_items', 'event_id', 'relationships', count(*), count(*) filter (
        event_id not in (select event_id from stg_events)) from stg_items
) tests (table_name, column_name, test_name, rows_tested, failures)
