-- uses: events
-- One row per entry of either key/value list.
select event_id, event_name, event_date_dt, list_name, position, entry.key as key,
    entry.value.string_value as string_value, entry.value.int_value as int_value,
    entry.value.float_value as float_value, entry.value.double_value as double_value,
    coalesce(string_value, int_value::varchar, double_value::varchar, float_value::varchar) as any_value
from (
    select event_id, event_name, event_date_dt, 'event_params' as list_name, unnest(event_params) as entry,
        generate_subscripts(event_params, 1) as position
    from events
    union all
    select event_id, event_name, event_date_dt, 'user_properties', unnest(user_properties),
        generate_subscripts(user_properties, 1)
    from events
)
