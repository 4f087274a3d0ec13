-- uses: export_rows
-- Every export row with its event id and readable dates, repeats included.
with keyed as (
    select *, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value as ga_session_id,
        coalesce(ga_session_id, -1) as session_part, row_number() over () as listed,
        make_timestamp(event_timestamp) as event_timestamp_utc,
        case when regexp_full_match(event_date, '[0-9]{8}')
            then try_strptime(event_date, '%Y%m%d')::date end as event_date_dt,
        case when regexp_full_match(table_suffix, '[0-9]{8}')
            then try_strptime(table_suffix, '%Y%m%d')::date end as shard_date
    from export_rows
)
select *, hash(user_pseudo_id, event_name, event_timestamp, event_bundle_sequence_id, stream_id, session_part)
    as event_id
from keyed
