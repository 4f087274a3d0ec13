-- uses: archive_lines
select line_id, status, table_suffix, doc ->> 'event_date' as event_date,
    (doc ->> 'event_timestamp')::bigint as event_timestamp, doc ->> 'event_name' as event_name,
    doc ->> 'user_pseudo_id' as user_pseudo_id, param(ga_session_id).int_value as ga_session_id,
    doc ->> '$.device.category' as device_category,
    case when status = 'ok' then coalesce(len(event_params), 0)::int end as param_count,
    case when status = 'ok' then coalesce(json_array_length(doc, '$.items'), 0)::int end as item_count
from archive_lines
