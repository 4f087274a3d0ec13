-- uses: events
with provisional as {events over unreached_intraday_rows}
select event_id, origin, event_date_dt, event_timestamp_utc, event_name, user_pseudo_id, ga_session_id,
    traffic_source_source, table_suffix
from (
    select *, 'daily' as origin from events
    union all
    select *, 'intraday' from provisional where event_id not in (select event_id from events)
)
