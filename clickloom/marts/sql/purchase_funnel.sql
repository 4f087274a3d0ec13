-- uses: sessions, events
with moments as (
    select clean(s.device_category) as device_category,
        list(event_timestamp_utc) filter (event_name = 'view_item') as views,
        list(event_timestamp_utc) filter (event_name = 'add_to_cart') as carts,
        list(event_timestamp_utc) filter (event_name = 'begin_checkout') as checkouts,
        list(event_timestamp_utc) filter (event_name = 'purchase') as purchases
    from sessions s join events using (user_pseudo_id, ga_session_id)
    group by session_key, 1
), viewed as (select *, list_min(views) as t1 from moments),
carted as (select *, list_min(list_filter(carts, lambda t: t >= t1)) as t2 from viewed),
checked_out as (select *, list_min(list_filter(checkouts, lambda t: t >= t2)) as t3 from carted),
steps as (
    select device_category, t1, unnest([1, 2, 3, 4]) as step,
        unnest(['view_item', 'add_to_cart', 'begin_checkout', 'purchase']) as step_name,
        unnest([t1, t2, t3, list_min(list_filter(purchases, lambda t: t >= t3))]) as reached,
        unnest([true, t1 is not null, t2 is not null, t3 is not null]) as could_reach
    from checked_out
)
select device_category, step, step_name, count(reached) as sessions,
    count(reached) / nullif(count(*) filter (could_reach), 0) as step_rate,
    avg(date_sub('microsecond', t1, reached) / 1e6) as avg_seconds_from_view
from steps
group by all
