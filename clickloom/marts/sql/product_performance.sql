-- uses: stg_items, fact_order_item
with interest as (
    select product_item_id,
        coalesce(last(item_category order by event_timestamp_utc, event_id, item_index) filter (item_category <> ''),
        '')
            as category,
        count(distinct event_id) filter (event_name = 'view_item') as views,
        count(distinct event_id) filter (event_name = 'add_to_cart') as cart_adds
    from stg_items
    group by 1
), products as (
    select product_item_id, category, views, cart_adds, count(distinct transaction_id) as orders,
        coalesce(sum(item_quantity), 0)::bigint as units,
        coalesce(sum(refunded_item_quantity), 0)::bigint as refunded_units,
        coalesce(round(sum(item_revenue::decimal(28, 6)), 2), 0)::double as revenue,
        coalesce(round(sum(net_item_revenue::decimal(28, 6)), 2), 0)::double as net_revenue
    from interest left join fact_order_item using (product_item_id)
    group by all
)
select *, cart_adds / nullif(views, 0) as cart_rate,
    rank() over (partition by category order by revenue desc) as category_rank
from products
