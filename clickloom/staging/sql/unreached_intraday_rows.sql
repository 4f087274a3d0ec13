-- uses: events
select * from intraday_events where table_suffix > (select coalesce(max(table_suffix), '') from events)
