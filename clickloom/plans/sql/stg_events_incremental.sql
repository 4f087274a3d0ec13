select event_id, event_date_dt, event_timestamp_utc, event_name, user_pseudo_id, ga_session_id,
    event_server_timestamp_offset_us, geo_city, ecommerce_purchase_revenue, table_suffix,
    case when table_suffix >= '20210404' then date '2021-04-11' when table_suffix >= '20210328' then date '2021-04-04'
        else date '2021-03-28' end as run_date
from {events through 20210411}
