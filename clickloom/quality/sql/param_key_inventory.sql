-- uses: list_entries, events
select list_name, event_name, key as param_key, count(*) as entries, count(distinct event_id) as events,
    count(string_value) as string_values, count(int_value) as int_values, count(float_value) as float_values,
    count(double_value) as double_values, count(*) - count(any_value) as empty_values,
    count(distinct event_id) / (select count(*) from events e where e.event_name = l.event_name) as coverage,
    min(event_date_dt) as first_date, max(event_date_dt) as last_date
from list_entries l
where key is not null
group by list_name, event_name, key
