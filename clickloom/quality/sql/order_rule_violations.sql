-- uses: events, fact_order
with transactions as (
    select param_transaction_id as transaction_id,
        count(*) filter (event_name = 'purchase') as purchase_events,
        count(*) filter (event_name = 'refund') as refund_events,
        count(distinct user_pseudo_id) filter (event_name = 'purchase') as buyers,
        min(event_timestamp_utc) filter (event_name = 'purchase') as first_purchase,
        min(event_timestamp_utc) filter (event_name = 'refund') as first_refund
    from events
    where event_name in ('purchase', 'refund') and param_transaction_id is not null
    group by 1
)
select transaction_id, rule, purchase_events, refund_events
from (
    select transaction_id, purchase_events, refund_events, purchase_events > 1 as repeated_purchase,
        buyers > 1 as several_users, order_key is not null and line_items is null as no_items,
        revenue_mismatch_flag as revenue_mismatch, net_revenue < -0.01 as over_refunded,
        first_refund < first_purchase as refund_before_order, order_key is null as refund_without_order
    from transactions left join fact_order using (transaction_id)
) unpivot (broken for rule in (repeated_purchase, several_users, no_items, revenue_mismatch, over_refunded,
    refund_before_order, refund_without_order))
where broken
