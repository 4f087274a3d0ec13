-- uses: fact_order, sessions
-- Each order with each of its touches, or once without any.
select transaction_id, order_ts, o.revenue, ga.ga_session_id, session_start_ts, traffic_campaign,
    coalesce(channel_grouping, 'Unattributed') as channel_grouping,
    count(ga.ga_session_id) over (partition by transaction_id) as touches,
    row_number() over (partition by transaction_id order by session_start_ts, ga.ga_session_id) as touch
from fact_order o
left join sessions ga
    on ga.user_pseudo_id = o.user_pseudo_id and session_start_ts between order_ts - interval 30 day and order_ts
