-- uses: events
select column_name, value, count(*) as events, min(event_date_dt) as first_date, max(event_date_dt) as last_date
from (
    select 'platform', platform, event_date_dt from events where platform not in ('WEB', 'IOS', 'ANDROID')
    union all
    select 'device_category', device_category, event_date_dt from events
    where device_category not in ('mobile', 'desktop', 'tablet')
    union all
    select 'param_currency', param_currency, event_date_dt from events
    where not regexp_full_match(param_currency, '[A-Z][A-Z][A-Z]')
    union all
    select 'event_name', event_name, event_date_dt from events
    where not regexp_full_match(event_name, '[a-z][a-z0-9_]*')
) failing (column_name, value, event_date_dt)
group by all
