-- uses: dim_device
select device_category, os, os_version, browser, browser_version, device_key,
    case
        when regexp_matches(os, '\b(ios|ipados|iphone)') then 'ios'
        when os like '%android%' then 'android'
        when os like '%windows%' then 'windows'
        when regexp_matches(os, 'macintosh|mac ?os|os x') then 'macos'
        when regexp_matches(os, 'chrome ?os') then 'chromeos'
        when regexp_matches(os, 'linux|ubuntu') then 'linux'
        when os in ('', '(not set)') then 'unknown'
        else 'other'
    end as os_family,
    browser_family, upper(trim(language, ' ')) as language_display
from dim_device
