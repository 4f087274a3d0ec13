-- uses: counted_snapshots
with days as (
    select unnest(generate_series(min(snapshot_date), max(snapshot_date), interval 1 day))::date as day
    from counted_snapshots
), states as (
    select *, lead(snapshot_date, 1, date 'infinity') over (partition by pseudo_user_id order by snapshot_date) as until
    from counted_snapshots
), belonging as (
    select distinct pseudo_user_id, audience.id as audience_id, day
    from (select *, unnest(audiences) as audience from states) join days on day >= snapshot_date and day < until
    where audience.id is not null
), counted as (
    select audience_id, day, count(today.pseudo_user_id) as members,
        count(*) filter (yesterday.pseudo_user_id is null) as joined_users,
        count(*) filter (today.pseudo_user_id is null) as left_users
    from belonging today
    full join (select * replace (day + 1 as day) from belonging) yesterday using (pseudo_user_id, audience_id, day)
    group by all
)
select audience_id, days.day as snapshot_date, coalesce(members, 0) as members,
    coalesce(joined_users, 0) as joined_users,
    coalesce(left_users, 0) as left_users
from (select audience_id, min(day) as first_day from belonging group by 1) join days on days.day >= first_day
left join counted using (audience_id, day)
