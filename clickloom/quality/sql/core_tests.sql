-- uses: fact_event, fact_pageview, fact_sessions, fact_order, fact_order_item, dim_device, dim_geo
-- uses: dim_items, dim_page, dim_traffic
select *, case when failures = 0 then 'pass' else 'warn' end as status
from (
    select 'fact_event', 'event_id', 'not_null', count(*), count(*) - count(event_id) from fact_event union all
    select 'fact_event', 'event_id', 'unique', count(*), (select count(*) from (select event_id from fact_event
        where event_id is not null group by 1 having count(*) > 1)) from fact_event union all
    select 'fact_pageview', 'event_id', 'not_null', count(*), count(*) - count(event_id) from fact_pageview union all
    select 'fact_pageview', 'event_id', 'unique', count(*), (select count(*) from (select event_id from fact_pageview
        where event_id is not null group by 1 having count(*) > 1)) from fact_pageview union all
    select 'fact_sessions', 'session_key', 'not_null', count(*), count(*) - count(session_key)
    from fact_sessions union all
    select 'fact_sessions', 'session_key', 'unique', count(*),
        (select count(*) from (select session_key from fact_sessions
        where session_key is not null group by 1 having count(*) > 1)) from fact_sessions union all
    select 'fact_order', 'order_key', 'not_null', count(*), count(*) - count(order_key) from fact_order union all
    select 'fact_order', 'order_key', 'unique', count(*), (select count(*) from (select order_key from fact_order
        where order_key is not null group by 1 having count(*) > 1)) from fact_order union all
    select 'fact_order_item', 'order_item_key', 'not_null', count(*), count(*) - count(order_item_key)
    from fact_order_item union all
    select 'fact_order_item', 'order_item_key', 'unique', count(*),
        (select count(*) from (select order_item_key from fact_order_item
        where order_item_key is not null group by 1 having count(*) > 1)) from fact_order_item union all
    select 'dim_device', 'device_key', 'not_null', count(*), count(*) - count(device_key) from dim_device union all
    select 'dim_device', 'device_key', 'unique', count(*), (select count(*) from (select device_key from dim_device
        where device_key is not null group by 1 having count(*) > 1)) from dim_device union all
    select 'dim_geo', 'geo_key', 'not_null', count(*), count(*) - count(geo_key) from dim_geo union all
    select 'dim_geo', 'geo_key', 'unique', count(*), (select count(*) from (select geo_key from dim_geo
        where geo_key is not null group by 1 having count(*) > 1)) from dim_geo union all
    select 'dim_items', 'item_key', 'not_null', count(*), count(*) - count(item_key) from dim_items union all
    select 'dim_items', 'item_key', 'unique', count(*), (select count(*) from (select item_key from dim_items
        where item_key is not null group by 1 having count(*) > 1)) from dim_items union all
    select 'dim_traffic', 'traffic_key', 'not_null', count(*), count(*) - count(traffic_key) from dim_traffic union all
    select 'dim_traffic', 'traffic_key', 'unique', count(*), (select count(*) from (select traffic_key from dim_traffic
        where traffic_key is not null group by 1 having count(*) > 1)) from dim_traffic union all
    select 'fact_event', 'date_key', 'not_null', count(*), count(*) - count(date_key) from fact_event union all
    select 'fact_event', 'user_key', 'not_null', count(*), count(*) - count(user_key) from fact_event union all
    select 'fact_pageview', 'date_key', 'not_null', count(*), count(*) - count(date_key) from fact_pageview union all
    select 'fact_pageview', 'user_key', 'not_null', count(*), count(*) - count(user_key) from fact_pageview union all
    select 'fact_sessions', 'date_key', 'not_null', count(*), count(*) - count(date_key) from fact_sessions union all
    select 'fact_sessions', 'user_key', 'not_null', count(*), count(*) - count(user_key) from fact_sessions union all
    select 'fact_order', 'date_key', 'not_null', count(*), count(*) - count(date_key) from fact_order union all
    select 'fact_order', 'user_key', 'not_null', count(*), count(*) - count(user_key) from fact_order union all
    select 'fact_order_item', 'date_key', 'not_null', count(*), count(*) - count(date_key)
    from fact_order_item union all
    select 'fact_order_item', 'user_key', 'not_null', count(*), count(*) - count(user_key)
    from fact_order_item union all
    select 'fact_order', 'transaction_id', 'not_null', count(*), count(*) - count(transaction_id)
    from fact_order union all
    select 'fact_order_item', 'transaction_id', 'not_null', count(*), count(*) - count(transaction_id)
    from fact_order_item union all
    select 'fact_pageview', 'page_key', 'not_null', count(*), count(*) - count(page_key) from fact_pageview union all
    select 'fact_order_item', 'item_key', 'not_null', count(*), count(*) - count(item_key)
    from fact_order_item union all
    select 'fact_sessions', 'user_pseudo_id', 'not_null', count(*), count(*) - count(user_pseudo_id)
    from fact_sessions union all
    select 'fact_sessions', 'ga_session_id', 'not_null', count(*), count(*) - count(ga_session_id)
    from fact_sessions union all
    select 'fact_sessions', 'session_start_ts', 'not_null', count(*), count(*) - count(session_start_ts)
    from fact_sessions union all
    select 'dim_device', 'device_category', 'not_null', count(*), count(*) - count(device_category)
    from dim_device union all
    select 'dim_device', 'os', 'not_null', count(*), count(*) - count(os) from dim_device union all
    select 'dim_device', 'browser', 'not_null', count(*), count(*) - count(browser) from dim_device union all
    select 'dim_traffic', 'source', 'not_null', count(*), count(*) - count(source) from dim_traffic union all
    select 'dim_traffic', 'medium', 'not_null', count(*), count(*) - count(medium) from dim_traffic union all
    select 'fact_pageview', 'page_key', 'relationships', count(*), count(*) filter (
        page_key not in (select page_key from dim_page)) from fact_pageview union all
    select 'fact_order_item', 'order_key', 'relationships', count(*), count(*) filter (
        order_key not in (select order_key from fact_order)) from fact_order_item union all
    select 'fact_order_item', 'item_key', 'relationships', count(*), count(*) filter (
        item_key not in (select item_key from dim_items)) from fact_order_item
) tests (table_name, column_name, test_name, rows_tested, failures)
