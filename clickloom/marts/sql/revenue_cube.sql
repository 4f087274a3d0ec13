-- uses: fact_order, dim_traffic, dim_device, dim_geo
with labelled as (
    select user_pseudo_id, revenue, net_revenue, coalesce(channel_grouping, '(unknown)') as channel_grouping,
        coalesce(device_category, '(unknown)') as device_category, coalesce(country, '(unknown)') as country
    from fact_order
    left join (select traffic_key, min(channel_grouping) as channel_grouping from dim_traffic group by 1)
        using (traffic_key)
    left join (select device_key, min(device_category) as device_category from dim_device group by 1) using (device_key)
    left join (select geo_key, min(country) as country from dim_geo group by 1) using (geo_key)
)
select grouping(channel_grouping, device_category, country)::int as grouping_level, channel_grouping, device_category,
    country, count(*) as orders, count(distinct user_pseudo_id) as buyers, round(sum(revenue), 6) as revenue,
    round(sum(net_revenue), 6) as net_revenue
from labelled
group by cube (channel_grouping, device_category, country)
having count(*) > 0
