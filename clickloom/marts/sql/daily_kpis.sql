-- uses: sessions, fact_order, stg_users
with days as (
    select unnest(generate_series(min(day), max(day), interval 1 day))::date as date
    from (select session_start_date from sessions union all select order_date from fact_order) seen (day)
)
select date, v.sessions, v.users, (select count(*) from stg_users where first_seen_ts::date = date) as new_users,
    engaged_sessions, pageviews, conversion_rate, orders, revenue, net_revenue,
    revenue / nullif(orders, 0) as average_order_value
from days,
    lateral (
        select count(*) as sessions, count(distinct user_pseudo_id) as users,
            count(*) filter (engaged_session_flag) as engaged_sessions,
            coalesce(sum(pageviews), 0)::bigint as pageviews,
            avg((transactions > 0)::int) as conversion_rate
        from sessions where session_start_date = date) v,
    lateral (
        select count(*) as orders, round(coalesce(sum(revenue), 0), 6) as revenue,
            round(coalesce(sum(net_revenue), 0), 6) as net_revenue
        from fact_order where order_date = date) o
