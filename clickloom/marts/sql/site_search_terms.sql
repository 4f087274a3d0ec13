-- uses: events
with searches as (
    select trim(regexp_replace(lower(param_text(search_term)), ' +', ' ', 'g'), ' ') as term, user_pseudo_id,
        param(search_results).int_value as results,
        exists (
            select 1 from events v
            where v.event_name = 'view_item' and v.user_pseudo_id = s.user_pseudo_id
                and v.ga_session_id = s.ga_session_id
                and v.event_timestamp_utc > s.event_timestamp_utc
                and v.event_timestamp_utc <= s.event_timestamp_utc + interval 5 minute) as followed
    from events s
    where event_name = 'view_search_results'
)
select term, count(*) as searches, count(distinct user_pseudo_id) as users,
    count(*) filter (results = 0) as zero_result_searches, count(*) filter (followed) as followed_searches,
    avg(followed::int) as follow_rate
from searches
where term <> ''
group by term
