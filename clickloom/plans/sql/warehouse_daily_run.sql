-- A fact gains the rows that the run takes and the stored table lacks; all else is as in a full build.
with before as {warehouse_full_build through 20210410},
after as {warehouse_full_build through 20210411},
stored as {fact_keys through 20210410},
visible as {fact_keys through 20210411},
missed as (
    select table_name, count(*) as missed_rows
    from visible anti join stored using (table_name, key)
    where touched_until < date '2021-04-11'
    group by table_name
)
select table_name, before.row_count as rows_before, after.row_count - coalesce(missed_rows, 0) as rows_after
from before join after using (table_name) left join missed using (table_name)
where table_name <> 'dim_date'
union all
select 'dim_date', date '2021-04-10' + 366 - date '2020-11-01', date '2021-04-11' + 366 - date '2020-11-01'
