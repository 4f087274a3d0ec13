-- uses: events
select p.event_id as purchase_event_id, r.event_id as refund_event_id, p.param_transaction_id as transaction_id,
    p.event_timestamp_utc as purchase_ts, r.event_timestamp_utc as refund_ts,
    date_sub('second', p.event_timestamp_utc, r.event_timestamp_utc) as lag_seconds
from events p join events r on r.param_transaction_id = p.param_transaction_id
where p.event_name = 'purchase' and r.event_name = 'refund' and p.param_transaction_id <> ''
    and r.event_timestamp_utc between p.event_timestamp_utc and p.event_timestamp_utc + interval 14 day
