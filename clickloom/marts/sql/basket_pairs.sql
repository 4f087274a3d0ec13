-- uses: fact_order_item
with contents as (
    select *, count(*) over (partition by product_item_id) as holding, count(distinct transaction_id) over () as n
    from (select distinct transaction_id, product_item_id from fact_order_item)
)
select a.product_item_id as product_a, b.product_item_id as product_b, count(*) as baskets, a.holding as baskets_a,
    b.holding as baskets_b, count(*) / a.n as support, count(*) / a.holding as confidence_ab,
    count(*) / b.holding as confidence_ba, count(*) * a.n / (a.holding * b.holding) as lift
from contents a join contents b on a.transaction_id = b.transaction_id and a.product_item_id < b.product_item_id
group by product_a, product_b, a.holding, b.holding, a.n
having count(*) > 1
