-- uses: keyed_events
select page_key, page_domain, canonical_path as page_path, page_query_clean,
    arg_max_null(page_title, turn) as page_title_latest,
    min(event_timestamp_utc) as first_seen_ts, max(event_timestamp_utc) as last_seen_ts, count(*) as observed_views
from keyed_events
where event_name = 'page_view' and page_key is not null
group by 1, 2, 3, 4
