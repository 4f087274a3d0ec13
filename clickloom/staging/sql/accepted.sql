-- uses: deliveries
select * from deliveries where shard_date >= date '2021-01-26' and event_date_dt is not null
