-- uses: events
with provisional as {events over intraday_events}
select coalesce(d.event_date_dt, i.event_date_dt) as event_date_dt, coalesce(d.event_name, i.event_name) as event_name,
    count(*) filter (d.event_id = i.event_id) as in_both,
    count(*) filter (i.event_id is null) as only_daily,
    count(*) filter (d.event_id is null) as only_intraday,
    sum(coalesce(d.ecommerce_purchase_revenue, 0)) as daily_revenue,
    sum(coalesce(i.ecommerce_purchase_revenue, 0)) as intraday_revenue
from events d full join provisional i on d.event_id = i.event_id
where coalesce(d.event_date_dt, i.event_date_dt)
    between (select min(event_date_dt) from provisional) and (select max(event_date_dt) from provisional)
group by 1, 2
