-- uses: accepted
with first_deliveries as (
    select event_name, (shard_date - event_date_dt)::int as delay_days
    from accepted
    qualify row_number() over (partition by event_id order by shard_date, event_date_dt) = 1
)
select delay_days, count(*) as events, count(*) filter (event_name = 'purchase') as purchases,
    count(*) filter (event_name = 'refund') as refunds,
    sum(count(*)) over (order by delay_days) / sum(count(*)) over () as cumulative_share,
    (sum(count(*)) over (order by delay_days desc) - count(*))::bigint as missed_by_lookback
from first_deliveries
group by delay_days
