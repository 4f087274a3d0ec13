-- uses: list_entries
select event_id,
    arg_min(any_value, position) filter (key = 'test_arm') as test_arm,
    arg_min(any_value, position) filter (key = 'session_engaged') as engaged_text,
    arg_min(any_value, position) filter (key = 'search_term') as search_term,
    arg_min(float_value, position) filter (key = 'load_seconds') as load_seconds,
    arg_min(string_value, position) filter (key = 'shipping_tier') as delivery,
    arg_min(int_value, position) filter (key = 'value') as whole_value,
    arg_min(double_value, position) filter (key = 'never_sent') as never_sent
from list_entries
where list_name = 'event_params'
group by event_id
