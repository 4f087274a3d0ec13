-- uses: events
with parts as (
    select page_location,
        lower(regexp_extract(page_location, '^https?://([^/]+)', 1)) as page_domain,
        coalesce(nullif(regexp_replace(regexp_extract(page_location, '^https?://[^/]+(/[^?#]*)', 1), '/$', ''), ''),
        '/')
            as page_path,
        coalesce(array_to_string(list_filter(string_split(regexp_extract(page_location, '\?([^#]*)', 1), '&'),
            lambda piece: not regexp_full_match(lower(split_part(piece, '=', 1)), 'utm.+|gclid|fbclid|msclkid')), '&'),
            '')
            as page_query_clean,
        count(*) as events
    from events
    where page_location is not null
    group by page_location
)
select * exclude (events), md5(page_domain || '|' || page_path || '|' || page_query_clean) as page_key, events
from parts
