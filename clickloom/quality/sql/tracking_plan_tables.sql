-- uses: events, list_entries
with planned(event_name, place, key, kind) as (
    values ('page_view', 1, 'page_location', 'auto'), ('page_view', 2, 'page_title', 'auto'),
        ('view_search_results', 1, 'search_term', 'string'), ('view_search_results', 2, 'search_results', 'int'),
        ('video_progress', 1, 'video_percent', 'int'), ('video_progress', 2, 'video_duration', 'int'),
        ('video_progress', 3, 'video_title', 'string'),
        ('purchase', 1, 'transaction_id', 'string'), ('purchase', 2, 'currency', 'string'),
        ('purchase', 3, 'value', 'double')
), sent as (
    select * exclude (event_name, event_date_dt) from list_entries where list_name = 'event_params'
), required as (
    select event_id, event_name, event_date_dt, place, key, count(any_value) > 0 as was_sent,
        arg_min(case kind when 'auto' then any_value when 'string' then string_value end, position) as as_text,
        arg_min(int_value, position) filter (kind = 'int') as as_int,
        arg_min(double_value, position) filter (kind = 'double') as as_double,
        as_text is null and as_int is null and as_double is null as unread
    from events join planned using (event_name) left join sent using (event_id, key)
    group by event_id, event_name, event_date_dt, place, key
)
select event_id, event_name, event_date_dt, bool_or(unread) as is_quarantined,
    coalesce(string_agg(key, ',' order by place) filter (unread and not was_sent), '') as missing_keys,
    coalesce(string_agg(key, ',' order by place) filter (unread and was_sent), '') as mistyped_keys,
    max(as_text) filter (key = 'page_location') as page_location,
    max(as_text) filter (key = 'page_title') as page_title,
    max(as_text) filter (key = 'search_term') as search_term,
    max(as_int) filter (key = 'search_results') as search_results,
    max(as_int) filter (key = 'video_percent') as video_percent,
    max(as_int) filter (key = 'video_duration') as video_duration,
    max(as_text) filter (key = 'video_title') as video_title,
    max(as_text) filter (key = 'transaction_id') as transaction_id,
    max(as_text) filter (key = 'currency') as currency,
    max(as_double) filter (key = 'value') as value
from required
group by event_id, event_name, event_date_dt
