-- uses: fact_order
with days as (
    select unnest(generate_series(min(order_date), max(order_date), interval 1 day))::date as date from fact_order
), daily as (
    select date, (year(date) + (month(date) >= 4)::int)::int as fiscal_year,
        ((month(date) + 8) % 12 // 3 + 1)::int as fiscal_quarter,
        ((month(date) + 8) % 12 + 1)::int as fiscal_month_number,
        make_date(fiscal_year - 1, 4, 1) as fiscal_year_start, make_date(fiscal_year, 3, 31) as fiscal_year_end,
        count(order_key) as orders, coalesce(sum(revenue), 0) as revenue
    from days left join fact_order on order_date = date
    group by date
)
select *, sum(revenue) over (partition by fiscal_year, fiscal_quarter order by date) as quarter_to_date,
    sum(revenue) over (partition by fiscal_year order by date) as year_to_date,
    lag(revenue, 7) over (order by date) as revenue_week_before
from daily
