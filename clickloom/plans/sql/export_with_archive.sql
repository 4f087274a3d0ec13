-- uses: archive_lines
select *, false as from_archive from raw_events
union all by name
select doc ->> 'event_date' as event_date, (doc ->> 'event_timestamp')::bigint as event_timestamp,
    doc ->> 'event_name' as event_name, doc ->> 'user_pseudo_id' as user_pseudo_id, doc ->> 'stream_id' as stream_id,
    (doc ->> 'event_bundle_sequence_id')::bigint as event_bundle_sequence_id,
    (doc ->> 'event_server_timestamp_offset')::bigint as event_server_timestamp_offset,
    event_params, table_suffix, true as from_archive
from archive_lines
where status = 'ok'
