-- uses: events
select user_pseudo_id, md5(user_pseudo_id) as user_key, count(*) as events, count(distinct ga_session_id) as sessions,
    sum(coalesce(len(items), 0))::bigint as item_entries
from events
where left(md5(user_pseudo_id), 2) <= '19'
group by user_pseudo_id
