-- uses: page_moves
select *, moves / sum(moves) over (partition by from_page_key) as share,
    (row_number() over (partition by from_page_key order by moves desc, to_page_key))::int as next_rank
from page_moves
qualify next_rank <= 5
