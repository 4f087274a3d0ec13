-- uses: page_moves, dim_page
with recursive reached (page_key, depth) using key (page_key) as (
    select page_key, 0 from dim_page where page_domain <> '' and page_path = '/' and page_query_clean = ''
    union all
    select distinct to_page_key, depth + 1 from reached join page_moves on from_page_key = page_key
    where to_page_key not in (select page_key from recurring.reached)
)
select page_key, page_domain, page_path, depth,
    (select min(from_page_key) from page_moves join reached closer on closer.page_key = from_page_key
        where to_page_key = p.page_key and closer.depth = r.depth - 1) as via_page_key
from dim_page p left join reached r using (page_key)
