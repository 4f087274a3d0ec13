-- uses: keyed_events, fact_sessions, fact_order, fact_order_item
-- Each fact row's key, and the last run date whose lookback takes it.
with transactions as (
    select param_transaction_id as transaction_id, max(event_date_dt) + 14 as touched_until
    from keyed_events where event_name in ('purchase', 'refund') group by 1
)
select 'fact_event' as table_name, event_id as key, event_date_dt + 3 as touched_until from keyed_events
union all
select 'fact_pageview', event_id, max(event_date_dt) over (partition by user_key) + 14
from keyed_events where event_name = 'page_view'
union all
select 'fact_sessions', session_key, max(event_date_dt) + 7
from keyed_events semi join fact_sessions using (session_key) group by session_key
union all
select 'fact_order', order_key, touched_until from fact_order join transactions using (transaction_id)
union all
select 'fact_order_item', order_item_key, touched_until from fact_order_item join transactions using (transaction_id)
