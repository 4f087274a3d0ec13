-- uses: counted_snapshots, events
with scored as (
    select predictions.purchase_score_7d as score, exists (
        select 1 from events
        where event_name = 'purchase' and user_pseudo_id = pseudo_user_id and event_date_dt - snapshot_date between 1
            and 7
    )::int as outcome
    from counted_snapshots
    where score between 0 and 1 and snapshot_date + 7 <= (select max(event_date_dt) from events)
)
select least(floor(10 * score), 9)::int as bucket, count(*) as snapshots, sum(outcome)::bigint as buyers,
    avg(score) as mean_score, avg(outcome) as purchase_rate, avg((score - outcome) ** 2) as brier_score
from scored
group by 1
