-- uses: events, fact_order
with dollars as (
    select param_transaction_id as transaction_id, ecommerce_purchase_revenue_in_usd as usd
    from events
    where event_name = 'purchase'
    qualify row_number() over (partition by param_transaction_id order by event_timestamp_utc desc, event_id desc) = 1
), days as (
    select order_date as date, upper(clean(currency)) as currency, count(*) as orders,
        count(*) filter (usd is not null and revenue > 0) as rated_orders,
        round(sum(revenue), 6) as revenue, round(sum(net_revenue), 6) as net_revenue,
        sum(usd) filter (revenue > 0) / sum(revenue) filter (usd is not null and revenue > 0) as usd_rate
    from fact_order join dollars using (transaction_id)
    group by all
), rates as (
    select currency, case when currency = 'USD' then 1 else usd_rate end as usd_rate, date as rate_date
    from days
    where currency = 'USD' or days.usd_rate is not null
)
select days.* exclude (usd_rate), rates.usd_rate, rate_date, revenue * rates.usd_rate as revenue_usd,
    net_revenue * rates.usd_rate as net_revenue_usd
from days asof left join rates on days.currency = rates.currency and days.date >= rates.rate_date
