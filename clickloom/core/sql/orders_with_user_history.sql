-- uses: fact_order, user_snapshot_history
select transaction_id, user_pseudo_id, order_ts, revenue, valid_from, loyalty_status, subscription_status, ltv_revenue
from fact_order
left join user_snapshot_history
    on pseudo_user_id = user_pseudo_id and valid_from <= order_ts and order_ts < coalesce(valid_to, 'infinity')
