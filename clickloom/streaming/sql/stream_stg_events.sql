-- uses: events
select event_id, event_date_dt, event_timestamp_utc, event_name, user_pseudo_id, ga_session_id,
    event_server_timestamp_offset_us, page_location, geo_city, ecommerce_purchase_revenue, table_suffix
from events
