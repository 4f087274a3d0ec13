-- uses: counted_snapshots
select pseudo_user_id, (row_number() over life)::int as version, make_timestamp(last_touch_timestamp) as valid_from,
    make_timestamp(lead(last_touch_timestamp) over life) as valid_to, valid_to is null as is_current, user_id,
    list_filter(user_properties, lambda p: p.key = 'loyalty_status')[1].value.string_value as loyalty_status,
    list_filter(user_properties, lambda p: p.key = 'subscription_status')[1].value.string_value as subscription_status,
    user_ltv.revenue as ltv_revenue
from counted_snapshots s
where last_touch_timestamp is not null and not exists (
    select 1 from counted_snapshots earlier
    where earlier.pseudo_user_id = s.pseudo_user_id and earlier.snapshot_date < s.snapshot_date
        and earlier.last_touch_timestamp >= s.last_touch_timestamp)
window life as (partition by pseudo_user_id order by snapshot_date)
