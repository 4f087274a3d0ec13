-- uses: order_touches
select transaction_id, order_ts, revenue, channel_grouping,
    case when touches > 0 then clean(traffic_campaign) end as campaign, ga_session_id as credited_session_id,
    date_sub('second', session_start_ts, order_ts) as seconds_to_order, touches
from order_touches
qualify row_number() over (partition by transaction_id order by channel_grouping = 'Direct', touch desc) = 1
