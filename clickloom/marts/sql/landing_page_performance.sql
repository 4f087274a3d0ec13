-- uses: sessions, dim_page
select landing_page_key, channel_grouping, page_domain, page_path, page_title_latest, count(*) as sessions,
    count(*) filter (engaged_session_flag is not true) as bounces,
    avg((engaged_session_flag is not true)::int) as bounce_rate,
    count(*) filter (conversions > 0) as converting_sessions,
    sum(revenue) as revenue, avg(session_duration_sec) as avg_duration_sec
from sessions join dim_page on page_key = landing_page_key
group by all
