-- uses: events
select * exclude (user_properties, event_params, items) from events
