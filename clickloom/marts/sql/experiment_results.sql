-- uses: events, list_entries
with exposures as (
    select event_id, arg_min(any_value, position) as test_arm
    from list_entries
    where list_name = 'event_params' and key = 'test_arm' and any_value is not null
    group by event_id
), assigned as (
    select user_pseudo_id, test_arm, event_timestamp_utc as exposed_ts
    from events join exposures using (event_id)
    where user_pseudo_id is not null
    qualify row_number() over (partition by user_pseudo_id order by event_timestamp_utc, event_id) = 1
), placed as (
    select user_pseudo_id as buyer, event_timestamp_utc as order_ts, ecommerce_purchase_revenue_in_usd as usd
    from events
    where event_name = 'purchase' and param_transaction_id is not null
    qualify row_number() over (partition by param_transaction_id order by event_timestamp_utc desc, event_id desc) = 1
), outcomes as (
    select test_arm, count(buyer) > 0 as bought, coalesce(sum(usd), 0) as revenue
    from assigned left join placed on buyer = user_pseudo_id and order_ts >= exposed_ts
    group by user_pseudo_id, test_arm
), arms as (
    select test_arm, count(*) as users, count(*) filter (bought) as buyers, avg(bought::int) as conversion_rate,
        avg(revenue) as revenue_per_user, var_samp(revenue) as spread
    from outcomes
    group by test_arm
), compared as (
    select arm.*, (arm.buyers + base.buyers) / (arm.users + base.users) as pooled,
        (arm.conversion_rate - base.conversion_rate)
            / nullif(sqrt(pooled * (1 - pooled) * (1 / arm.users + 1 / base.users)), 0) as conversion_z,
        (arm.revenue_per_user - base.revenue_per_user)
            / nullif(sqrt(arm.spread / arm.users + base.spread / base.users), 0) as revenue_t
    from arms arm left join arms base
        on base.test_arm = 'a' and arm.test_arm <> 'a' and least(arm.users, base.users) > 1
)
select * exclude (spread, pooled) from compared
