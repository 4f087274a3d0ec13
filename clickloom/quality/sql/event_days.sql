-- uses: events
-- Every date from the first to the last of the staged events.
select unnest(generate_series(min(event_date_dt), max(event_date_dt), interval 1 day))::date as event_date_dt
from events
