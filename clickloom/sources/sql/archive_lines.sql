-- Each archived line with its status, and as JSON if that is 'ok'.
with objects as (
    select line_id, nullif(regexp_extract(file_name, '^events_([0-9]{8})', 1), '') as table_suffix,
        case when json_valid(line) and starts_with(trim(line), chr(123)) then line::json end as doc
    from export_lines
), judged as (
    select *, case
        when doc is null then 'malformed'
        when (doc ->> 'event_name') is not null and json_type(doc, '$.event_timestamp') in ('BIGINT', 'UBIGINT')
            and json_type(doc, '$.event_date') = 'VARCHAR' and regexp_full_match(doc ->> 'event_date', '[0-9]{8}')
            and try_strptime(doc ->> 'event_date', '%Y%m%d') is not null then 'ok'
        else 'invalid' end as status
    from objects
)
select line_id, status, table_suffix, case when status = 'ok' then doc end as doc,
    from_json(case when status = 'ok' then doc -> 'event_params' end,
        '[{"key": "varchar", "value": {"int_value": "bigint"}}]') as event_params
from judged
