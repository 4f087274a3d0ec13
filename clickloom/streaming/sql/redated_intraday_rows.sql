-- The intraday rows with dates that staging accepts, since their own play no role in the streams.
select * replace ('99991231' as event_date, '99991231' as table_suffix) from intraday_events
