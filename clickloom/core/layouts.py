"""Primary keys, partitioning and clustering for the star schema tables."""

from clickloom.sources.tables import Layout

LAYOUTS = {
    "dim_date": Layout(("date_key",), cluster_by=("date",)),
    "dim_device": Layout(("device_key",)),
    "dim_geo": Layout(("geo_key",)),
    "dim_items": Layout(("item_key",), cluster_by=("item_key",)),
    "dim_page": Layout(("page_key",)),
    "dim_traffic": Layout(("traffic_key",)),
    "dim_user": Layout(("user_key",)),
    "fact_event": Layout(
        ("event_id",),
        "event_date_dt",
        ("event_name", "session_key", "user_key"),
        fixed_time="event_timestamp_utc",
    ),
    "fact_pageview": Layout(
        ("event_id",),
        "event_date_dt",
        ("user_key", "ga_session_id", "sk_page"),
        fixed_time="event_timestamp_utc",
    ),
    "fact_sessions": Layout(
        ("session_key",), "session_start_date", ("user_key", "traffic_key")
    ),
    "fact_order": Layout(
        ("order_key",),
        "order_date",
        ("user_key", "traffic_key", "device_key", "geo_key"),
    ),
    "fact_order_item": Layout(
        ("order_item_key",), "order_date", ("user_key", "ga_session_id", "item_key")
    ),
}
