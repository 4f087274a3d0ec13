-- uses: dim_geo
select country, region, city, geo_key,
    case when country not in ('', '(not set)') then capitalise(country) end as country_display,
    case when region not in ('', '(not set)') then capitalise(region) end as region_display,
    case when city not in ('', '(not set)') then capitalise(city) end as city_display,
    case when city not in ('', '(not set)') then 'city' when region not in ('', '(not set)') then 'region'
        when country not in ('', '(not set)') then 'country' else 'unknown' end as geo_scope,
    country not in ('', '(not set)') and country in (select clean(listed.country) from eu_countries listed)
        as is_eu_member
from dim_geo
