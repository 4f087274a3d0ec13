-- uses: deliveries
with days as (
    select unnest(generate_series(date '2020-11-01', max(shard_date) + 365, interval 1 day))::date as date
    from deliveries
)
select date, hash(date) as date_key, year(date)::int as year, quarter(date)::int as quarter, month(date)::int as month,
    day(date)::int as day_of_month, dayofyear(date)::int as day_of_year, dayname(date) as day_name,
    monthname(date) as month_name, left(date::varchar, 7) as yyyymm, date::varchar as iso_date,
    week(date)::int as iso_week, isoyear(date)::int as iso_year, date - (isodow(date) - 1)::int as iso_week_start,
    iso_week_start + 6 as iso_week_end, isodow(date)::int as iso_day_of_week, isodow(date) > 5 as is_weekend,
    make_date(year, month, 1) as month_start, last_day(date) as month_end,
    make_date(year, 3 * quarter - 2, 1) as quarter_start, last_day(make_date(year, 3 * quarter, 1)) as quarter_end,
    make_date(year, 1, 1) as year_start, make_date(year, 12, 31) as year_end,
    date = month_start as is_month_start, date = month_end as is_month_end,
    date = quarter_start as is_quarter_start, date = quarter_end as is_quarter_end,
    date = year_start as is_year_start, date = year_end as is_year_end,
    1 as fiscal_year_start_month, year as fiscal_year, month as fiscal_month_number, quarter as fiscal_quarter,
    year_start as fiscal_year_start, year_end as fiscal_year_end
from days
