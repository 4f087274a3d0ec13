-- uses: events
with mixes as (
    select clean(traffic_source_source) as source, clean(traffic_source_medium) as medium,
        clean(traffic_campaign) as campaign, clean(traffic_term) as term, count(*) as events
    from events
    group by all
), described as (
    select *, coalesce(nullif(regexp_extract(source, '^(?:https?://)?([^/]+)', 1), ''), source) as host,
        source in ('facebook', 'fb', 'instagram', 'ig', 'tiktok', 'twitter', 'x', 'linkedin', 'pinterest', 'youtube',
            'yt', 'snapchat', 'reddit', 'quora', 'threads', 'wechat', 'weibo', 'vk', 'line') as social
    from mixes
)
select source, medium, campaign, term, case
    when campaign = '' and term = '' and (medium = '(none)' or source in ('(direct)', 'direct', '')) then 'Direct'
    when regexp_matches(medium, 'paid[-_ ]?social') or social and regexp_matches(medium, 'display|banner|cpm')
        then 'Paid Social'
    when social or medium in ('social', 'social-network', 'social-media', 'sm') then 'Organic Social'
    when regexp_matches(medium, 'cpc|ppc|paid-?search|sem')
        or medium = 'paid' and source in ('google', 'bing', 'yahoo', 'baidu', 'duckduckgo') then 'Paid Search'
    when regexp_matches(medium, 'organic|seo') then 'Organic Search'
    when regexp_matches(medium, 'display|banner|cpm') then 'Display'
    when regexp_matches(medium, 'video|cpv|trueview') then 'Video'
    when regexp_matches(medium, 'e-?mail|newsletter') then 'Email'
    when contains(medium, 'affiliate') then 'Affiliates'
    when contains(medium, 'referral') or medium = '' and campaign = '' and host not in ('', 'direct', '(direct)')
        then 'Referral'
    else 'Unassigned' end as channel_grouping,
    events
from described
