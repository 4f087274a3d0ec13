-- uses: stg_items
select item_key, arg_max(nullif(product_item_id, ''), turn) as product_item_id,
    arg_max(nullif(item_name, ''), turn) as item_name_latest,
    arg_max(nullif(item_variant, ''), turn) as item_variant_latest,
    arg_max(nullif(item_brand, ''), turn) as item_brand_latest,
    arg_max(nullif(item_category, ''), turn) as item_category,
    arg_max(nullif(item_category2, ''), turn) as item_category2,
    arg_max(nullif(item_category3, ''), turn) as item_category3,
    arg_max(nullif(item_category4, ''), turn) as item_category4,
    arg_max(nullif(item_category5, ''), turn) as item_category5,
    min(event_timestamp_utc) as first_seen_ts, max(event_timestamp_utc) as last_seen_ts, count(*) as observed_item_rows,
    min(item_price) as min_observed_price, max(item_price) as max_observed_price, avg(item_price) as avg_observed_price,
    max(event_timestamp_utc) + interval 180 day >= timestamp '2021-09-01' as is_active_recent
from (select *, row_number() over (order by event_timestamp_utc, event_id, item_index) as turn from stg_items)
group by item_key
