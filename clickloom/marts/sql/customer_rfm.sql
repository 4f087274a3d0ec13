-- uses: fact_order
with buyers as (
    select user_pseudo_id, ((select max(order_date) from fact_order) - max(order_date))::int as recency_days,
        count(*) as frequency, round(sum(net_revenue::decimal(28, 6)), 2)::double as monetary
    from fact_order
    where user_pseudo_id is not null
    group by user_pseudo_id
)
select *, (1 + 5 * (rank() over (order by recency_days desc) - 1) // count(*) over ())::int as r_score,
    (1 + 5 * (rank() over (order by frequency) - 1) // count(*) over ())::int as f_score,
    (1 + 5 * (rank() over (order by monetary) - 1) // count(*) over ())::int as m_score,
    concat(r_score, f_score, m_score) as rfm_cell
from buyers
