-- uses: events
with entries as (
    select *, unnest(items) as item, (generate_subscripts(items, 1) - 1)::int as item_index from events
)
select event_id, item_index, hash(event_id, item_index) as event_item_key,
    hash(item.item_id, item.item_name, item.item_variant) as item_key,
    user_pseudo_id, event_name, event_date_dt, event_timestamp_utc, event_previous_timestamp_utc,
    event_server_timestamp_utc, user_first_touch_timestamp_utc,
    item.item_id as product_item_id, item.item_name, item.item_variant, item.item_brand, item.item_category,
    item.item_category2, item.item_category3, item.item_category4, item.item_category5,
    item.price_in_usd as item_price_in_usd, item.price as item_price, item.quantity as item_quantity,
    item.item_revenue, item.item_revenue_in_usd, item.item_refund, item.item_refund_in_usd,
    item.coupon as item_coupon, item.affiliation as item_affiliation, item.location_id as item_location_id,
    item.item_list_id, item.item_list_name, item.item_list_index,
    item.promotion_id as item_promotion_id, item.promotion_name as item_promotion_name,
    item.creative_name as item_creative_name, item.creative_slot as item_creative_slot,
    param_transaction_id, param(currency).string_value as param_currency
from entries
where item.item_id is not null
