-- uses: fact_pageview
select page_key, page_domain, page_path, count(*) as views, count(distinct user_pseudo_id) as users,
    count(*) filter (tracked) as session_views, count(*) filter (tracked and is_entrance) as entrances,
    count(*) filter (tracked and is_exit) as exits, avg(is_exit::int) filter (tracked) as exit_rate,
    avg(time_on_page_sec) filter (tracked) as avg_time_on_page_sec,
    median(time_on_page_sec) filter (tracked) as median_time_on_page_sec
from (select *, user_pseudo_id is not null and ga_session_id is not null as tracked from fact_pageview)
where page_key is not null
group by all
