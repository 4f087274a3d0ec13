-- Each intraday event once, whatever its dates say.
select distinct event_id, event_name, event_timestamp_utc, user_pseudo_id, ga_session_id
from {deliveries over intraday_events}
