-- uses: keyed_events, stg_items, dim_items
with sold as (
    select i.*, e.user_key, e.session_key, e.device_key, e.geo_key, e.traffic_key, e.ga_session_id, e.utc_date,
        e.param_currency as currency
    from stg_items i join keyed_events e using (event_id)
    where i.event_name = 'purchase' and i.param_transaction_id is not null
    qualify e.turn = max(e.turn) over (partition by i.param_transaction_id, item_index)
), returned as (
    select param_transaction_id, item_key, sum(item_quantity)::bigint as quantity, sum(item_revenue) as amount
    from stg_items
    where event_name = 'refund'
    group by all
)
select param_transaction_id as transaction_id, item_index, hash(param_transaction_id, item_index) as order_item_key,
    hash(param_transaction_id) as order_key, user_key, session_key, hash(utc_date) as date_key, device_key, geo_key,
    traffic_key, user_pseudo_id, ga_session_id, currency, event_timestamp_utc as order_ts, utc_date as order_date,
    item_key, s.product_item_id, coalesce(item_name_latest, item_name) as item_name,
    coalesce(item_brand_latest, item_brand) as item_brand, coalesce(item_variant_latest, item_variant) as item_variant,
    coalesce(p.item_category, s.item_category) as item_category1,
    coalesce(p.item_category2, s.item_category2) as item_category2,
    coalesce(p.item_category3, s.item_category3) as item_category3,
    coalesce(p.item_category4, s.item_category4) as item_category4,
    coalesce(p.item_category5, s.item_category5) as item_category5,
    item_price, item_quantity, item_revenue, coalesce(quantity, 0) as refunded_item_quantity,
    round(coalesce(amount, 0), 6) as refunded_item_revenue,
    item_quantity - least(item_quantity, refunded_item_quantity) as net_item_quantity,
    round(item_revenue - refunded_item_revenue, 6) as net_item_revenue,
    round(greatest(coalesce(item_price * item_quantity, 0) - coalesce(item_revenue, 0), 0), 6) as item_discount_value,
    item_revenue / nullif(item_quantity, 0) as purchase_unit_price,
    net_item_revenue / nullif(net_item_quantity, 0) as effective_unit_price, item_coupon, item_affiliation
from sold s left join returned using (param_transaction_id, item_key) left join dim_items p using (item_key)
