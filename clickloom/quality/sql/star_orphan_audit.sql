-- uses: fact_event, dim_date, dim_user, fact_sessions, dim_device, dim_geo, dim_traffic, dim_page
with parents (column_name, parent_table) as (
    values ('date_key', 'dim_date'), ('user_key', 'dim_user'), ('session_key', 'fact_sessions'),
        ('device_key', 'dim_device'), ('geo_key', 'dim_geo'), ('traffic_key', 'dim_traffic'), ('page_key', 'dim_page')
), links (linking_column, key, found) as (
    select 'date_key', date_key, date_key in (select date_key from dim_date) from fact_event union all
    select 'user_key', user_key, user_key in (select user_key from dim_user) from fact_event union all
    select 'session_key', session_key, session_key in (select session_key from fact_sessions) from fact_event union all
    select 'device_key', device_key, device_key in (select device_key from dim_device) from fact_event union all
    select 'geo_key', geo_key, geo_key in (select geo_key from dim_geo) from fact_event union all
    select 'traffic_key', traffic_key, traffic_key in (select traffic_key from dim_traffic) from fact_event union all
    select 'page_key', page_key, page_key in (select page_key from dim_page) from fact_event
)
select column_name, parent_table, count(linking_column) - count(key) as null_rows,
    count(*) filter (found) as matched_rows, count(key) filter (not found) as orphan_rows,
    count(distinct key) filter (not found) as orphan_keys
from parents left join links on linking_column = column_name
group by all
