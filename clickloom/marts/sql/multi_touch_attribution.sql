-- uses: order_touches
with weighted as (
    select *, coalesce(pow(0.5, date_sub('microsecond', session_start_ts, order_ts) / 604800e6), 1) as decay
    from order_touches
), credits as (
    select channel_grouping, revenue, (touch = 1)::double as first, 1 / greatest(touches, 1) as linear,
        decay / sum(decay) over (partition by transaction_id) as time_decay,
        case when touches < 3 then linear when touch in (1, touches) then 0.4 else 0.2 / (touches - 2) end as position
    from weighted
)
select model, channel_grouping, sum(credit) as credited_orders, sum(credit * revenue) as credited_revenue
from credits unpivot (credit for model in (first, linear, time_decay, position))
where credit > 0
group by all
