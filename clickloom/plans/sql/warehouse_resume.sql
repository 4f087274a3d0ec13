-- uses: events, dim_page, fact_sessions, fact_order
select 'stg_events' as table_name, 1 as finished_in_attempt, true as visible_after_stop, count(*) as row_count,
    count(distinct event_id) as distinct_keys
from events
union all select 'dim_page', 1, true, count(*), count(distinct page_key) from dim_page
union all select 'fact_sessions', 2, false, count(*), count(distinct session_key) from fact_sessions
union all select 'fact_order', 2, false, count(*), count(distinct order_key) from fact_order
