-- uses: stg_events, stg_items, stg_users, dim_date, dim_device, dim_geo, dim_items, dim_page, dim_traffic
-- uses: dim_user, fact_event, fact_pageview, fact_sessions, fact_order, fact_order_item
select table_name, case when table_name like 'stg%' then 'staging' else 'core' end as layer, row_count
from (
    select 'stg_events', count(*) from stg_events union all
    select 'stg_items', count(*) from stg_items union all
    select 'stg_users', count(*) from stg_users union all
    select 'dim_date', count(*) from dim_date union all
    select 'dim_device', count(*) from dim_device union all
    select 'dim_geo', count(*) from dim_geo union all
    select 'dim_items', count(*) from dim_items union all
    select 'dim_page', count(*) from dim_page union all
    select 'dim_traffic', count(*) from dim_traffic union all
    select 'dim_user', count(*) from dim_user union all
    select 'fact_event', count(*) from fact_event union all
    select 'fact_pageview', count(*) from fact_pageview union all
    select 'fact_sessions', count(*) from fact_sessions union all
    select 'fact_order', count(*) from fact_order union all
    select 'fact_order_item', count(*) from fact_order_item
) counts (table_name, row_count)
