-- uses: keyed_events
with mixes as (
    select source, medium, campaign, content, term, traffic_key, channel_grouping,
        coalesce(nullif(regexp_extract(source, '^(?:https?://)?([^/]+)', 1), ''), source) as host,
        min(event_timestamp_utc) as first_seen_ts, max(event_timestamp_utc) as last_seen_ts,
        count(*) as events_observed, count(distinct user_pseudo_id) as users_observed,
        count(distinct session_key) filter (user_pseudo_id is not null) as sessions_observed
    from keyed_events
    where ga_session_id is not null
    group by all
)
select source, medium, campaign, content, term, traffic_key, channel_grouping,
    channel_grouping in ('Paid Search', 'Paid Social', 'Display', 'Video') as is_paid,
    channel_grouping in ('Organic Search', 'Organic Social', 'Referral', 'Email', 'Direct') as is_nonpaid,
    nullif(capitalise(host), '') as source_host, nullif(capitalise(source), '') as source_display,
    nullif(medium, '') as medium_display, nullif(capitalise(campaign), '') as campaign_display,
    nullif(capitalise(content), '') as content_display, nullif(term, '') as term_display,
    first_seen_ts, last_seen_ts, first_seen_ts::date as first_seen_date, last_seen_ts::date as last_seen_date,
    events_observed, users_observed, sessions_observed
from mixes
