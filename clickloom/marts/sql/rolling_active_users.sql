-- uses: events, event_days
select d.event_date_dt as date,
    count(distinct user_pseudo_id) filter (e.event_date_dt = d.event_date_dt) as active_1d,
    count(distinct user_pseudo_id) filter (e.event_date_dt > d.event_date_dt - 7) as active_7d,
    count(distinct user_pseudo_id) as active_28d, active_1d / nullif(active_28d, 0) as stickiness
from event_days d
left join (select distinct user_pseudo_id, event_date_dt from events) e
    on e.event_date_dt between d.event_date_dt - 27 and d.event_date_dt
group by 1
