-- uses: stg_items, events
with listed as (
    select i.user_pseudo_id, ga_session_id, product_item_id, i.event_name, i.event_timestamp_utc as moment
    from stg_items i join events using (event_id)
    where i.user_pseudo_id is not null
), carts as (
    select user_pseudo_id, ga_session_id, product_item_id, min(moment) as added_ts
    from listed
    where event_name = 'add_to_cart' and ga_session_id is not null
    group by all
)
select c.*, p.moment as purchased_ts, case
    when p.ga_session_id = c.ga_session_id then 'same_session'
    when p.moment is not null then 'later'
    when added_ts + interval 7 day > (select max(event_timestamp_utc) from events) then 'open'
    else 'abandoned' end as outcome
from carts c
left join (from listed where event_name = 'purchase') p
    on p.user_pseudo_id = c.user_pseudo_id and p.product_item_id = c.product_item_id
    and p.moment between added_ts and added_ts + interval 7 day
qualify row_number() over (
    partition by c.user_pseudo_id, c.ga_session_id, c.product_item_id
    order by p.moment, p.ga_session_id is distinct from c.ga_session_id) = 1
