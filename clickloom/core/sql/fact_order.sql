-- uses: keyed_events, stg_items
with latest as (
    select * from keyed_events
    where event_name = 'purchase' and param_transaction_id is not null
    qualify turn = max(turn) over (partition by param_transaction_id)
), listed as (
    select event_id, count(*) as line_items, count(distinct product_item_id) as distinct_items,
        sum(item_quantity)::bigint as items_quantity, sum(item_revenue) as items_revenue
    from stg_items
    group by event_id
), returned as (
    select param_transaction_id, sum(items_quantity)::bigint as quantity,
        coalesce(nullif(round(sum(ecommerce_refund_value), 6), 0), round(sum(items_revenue), 6)) as amount
    from keyed_events left join listed using (event_id)
    where event_name = 'refund'
    group by 1
)
select param_transaction_id as transaction_id, hash(param_transaction_id) as order_key, user_key, session_key,
    hash(utc_date) as date_key, device_key, geo_key, traffic_key, user_pseudo_id, ga_session_id,
    param_currency as currency, event_timestamp_utc as order_ts, utc_date as order_date,
    coalesce(ecommerce_purchase_revenue, 0) as revenue, coalesce(ecommerce_tax_value, 0) as tax,
    coalesce(ecommerce_shipping_value, 0) as shipping, line_items, distinct_items, items_quantity, items_revenue,
    coalesce(amount, 0) as refund_value, coalesce(quantity, 0) as refunded_items_qty,
    round(revenue - refund_value, 6) as net_revenue, revenue / nullif(items_quantity, 0) as avg_item_price,
    round(abs(coalesce(items_revenue, 0) - revenue), 6) > 0.01 as revenue_mismatch_flag,
    refund_value > 0 as has_refund_flag, param_coupon as order_coupon, param_affiliation as order_affiliation,
    param_shipping_tier as shipping_tier
from latest left join listed using (event_id) left join returned using (param_transaction_id)
