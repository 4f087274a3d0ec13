select user_pseudo_id, start_ts, end_ts, events, pageviews
from {gap_sessions over redated_intraday_rows}
