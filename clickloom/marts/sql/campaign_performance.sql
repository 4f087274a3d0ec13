-- uses: sessions
with campaigns as (
    select channel_grouping, clean(traffic_source) as source, clean(traffic_medium) as medium,
        clean(traffic_campaign) as campaign, count(*) as sessions, count(distinct user_pseudo_id) as users,
        count(*) filter (session_number = 1) as first_sessions,
        count(*) filter (engaged_session_flag) as engaged_sessions,
        sum(conversions)::bigint as conversions, sum(transactions)::bigint as transactions, sum(revenue) as revenue
    from sessions
    group by all
)
select *, engaged_sessions / sessions as engagement_rate, revenue / sessions as revenue_per_session,
    revenue / nullif(sum(revenue) over (partition by channel_grouping), 0) as revenue_share
from campaigns
