-- uses: fact_pageview
select a.page_key as from_page_key, b.page_key as to_page_key, a.page_path as from_path, b.page_path as to_path,
    count(*) as moves
from fact_pageview a join fact_pageview b using (user_pseudo_id, ga_session_id)
where b.view_number_in_session = a.view_number_in_session + 1 and a.page_key <> b.page_key
group by all
