-- Each row as the last run that took it computed it.
with run_0 as (
    select *, date '2021-03-28' as run_date
    from {fact_order through 20210328}
), run_1 as (
    select *, date '2021-04-04' as run_date
    from {fact_order through 20210404}
    where transaction_id in (
        select param_transaction_id from {keyed_events through 20210404}
        where event_name in ('purchase', 'refund') and event_date_dt >= date '2021-04-04' - 14)
), run_2 as (
    select *, date '2021-04-11' as run_date
    from {fact_order through 20210411}
    where transaction_id in (
        select param_transaction_id from {keyed_events through 20210411}
        where event_name in ('purchase', 'refund') and event_date_dt >= date '2021-04-11' - 14)
)
select transaction_id, order_key, user_key, order_ts, order_date, revenue, line_items, refund_value,
    refunded_items_qty, net_revenue, has_refund_flag, run_date
from (from run_0 union all from run_1 union all from run_2)
qualify run_date = max(run_date) over (partition by order_key)
