-- uses: list_entries
select event_id,
    arg_min(string_value, position) filter (key = 'page_location') as page_location,
    arg_min(string_value, position) filter (key = 'page_referrer') as page_referrer,
    arg_min(string_value, position) filter (key = 'page_title') as page_title,
    arg_min(int_value, position) filter (key = 'ga_session_id') as ga_session_id,
    arg_min(int_value, position) filter (key = 'ga_session_number') as ga_session_number,
    arg_min(int_value, position) filter (key = 'engaged_session_event') as engaged_session_event,
    arg_min(int_value, position) filter (key = 'engagement_time_msec') as engagement_time_msec,
    arg_min(string_value, position) filter (key = 'session_engaged') as session_engaged,
    arg_min(int_value, position) filter (key = 'percent_scrolled') as percent_scrolled,
    arg_min(double_value, position) filter (key = 'value') as param_value,
    arg_min(string_value, position) filter (key = 'currency') as param_currency,
    arg_min(string_value, position) filter (key = 'transaction_id') as param_transaction_id,
    arg_min(string_value, position) filter (key = 'affiliation') as param_affiliation,
    arg_min(string_value, position) filter (key = 'coupon') as param_coupon,
    arg_min(string_value, position) filter (key = 'payment_type') as param_payment_type,
    arg_min(string_value, position) filter (key = 'content_type') as content_type,
    arg_min(string_value, position) filter (key = 'content_id') as content_id,
    arg_min(string_value, position) filter (key = 'content_group') as content_group,
    arg_min(string_value, position) filter (key = 'source') as param_source,
    arg_min(string_value, position) filter (key = 'medium') as param_medium,
    arg_min(string_value, position) filter (key = 'campaign') as param_campaign,
    arg_min(string_value, position) filter (key = 'term') as param_term,
    arg_min(string_value, position) filter (key = 'content') as param_content,
    arg_min(string_value, position) filter (key = 'gclid') as gclid,
    arg_min(string_value, position) filter (key = 'dclid') as dclid,
    arg_min(string_value, position) filter (key = 'srsltid') as srsltid,
    arg_min(string_value, position) filter (key = 'search_term') as search_term,
    arg_min(int_value, position) filter (key = 'search_results') as search_results,
    arg_min(int_value, position) filter (key = 'video_current_time') as video_current_time,
    arg_min(int_value, position) filter (key = 'video_duration') as video_duration,
    arg_min(int_value, position) filter (key = 'video_percent') as video_percent,
    arg_min(string_value, position) filter (key = 'video_provider') as video_provider,
    arg_min(string_value, position) filter (key = 'video_title') as video_title,
    arg_min(string_value, position) filter (key = 'video_url') as video_url,
    arg_min(string_value, position) filter (key = 'visible') as visible,
    arg_min(string_value, position) filter (key = 'file_extension') as file_extension,
    arg_min(string_value, position) filter (key = 'file_name') as file_name,
    arg_min(string_value, position) filter (key = 'link_classes') as link_classes,
    arg_min(string_value, position) filter (key = 'link_domain') as link_domain,
    arg_min(string_value, position) filter (key = 'link_id') as link_id,
    arg_min(string_value, position) filter (key = 'link_text') as link_text,
    arg_min(string_value, position) filter (key = 'link_url') as link_url,
    arg_min(string_value, position) filter (key = 'outbound') as outbound,
    arg_min(int_value, position) filter (key = 'debug_mode') as debug_mode,
    arg_min(string_value, position) filter (key = 'debug_target') as debug_target,
    arg_min(string_value, position) filter (key = 'method') as method,
    arg_min(int_value, position) filter (key = 'entrances') as entrances,
    arg_min(string_value, position) filter (key = 'ignore_referrer') as ignore_referrer,
    arg_min(string_value, position) filter (key = 'campaign_content') as campaign_content,
    arg_min(string_value, position) filter (key = 'campaign_id') as campaign_id,
    arg_min(string_value, position) filter (key = 'campaign_source') as campaign_source,
    arg_min(string_value, position) filter (key = 'campaign_medium') as campaign_medium,
    arg_min(string_value, position) filter (key = 'campaign_name') as campaign_name,
    arg_min(string_value, position) filter (key = 'campaign_term') as campaign_term
from list_entries
where list_name = 'event_params'
group by event_id
