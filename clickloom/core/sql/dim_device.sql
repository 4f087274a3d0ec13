-- uses: keyed_events
select category as device_category, os, os_version, browser, browser_version, device_key,
    lower(arg_max(nullif(device_mobile_brand_name, ''), turn)) as brand,
    lower(arg_max(nullif(device_mobile_model_name, ''), turn)) as model,
    lower(arg_max(nullif(device_mobile_marketing_name, ''), turn)) as marketing_name,
    arg_max(nullif(device_mobile_os_hardware_model, ''), turn) as hardware_model,
    arg_max(nullif(device_language, ''), turn) as language,
    arg_max(lower(coalesce(device_is_limited_ad_tracking, '')) in ('true', '1', 'yes'), turn) as limit_ad_tracking,
    case
        when contains(browser, 'edge') then 'edge'
        when contains(browser, 'firefox') then 'firefox'
        when contains(browser, 'samsung') then 'samsung internet'
        when contains(browser, 'opera') then 'opera'
        when contains(browser, 'chrome') then 'chrome'
        when contains(browser, 'safari') then 'safari'
        else browser
    end as browser_family,
    category in ('mobile', 'tablet') as is_mobile, category = 'tablet' as is_tablet, category = 'desktop' as is_desktop,
    min(event_timestamp_utc) as first_seen_ts, max(event_timestamp_utc) as last_seen_ts,
    count(*) as events_observed, count(distinct user_pseudo_id) as users_observed
from keyed_events
group by category, os, os_version, browser, browser_version, device_key
