"""Generate a small synthetic export with dirty data or edge cases in nearly every field.

Timestamps use a few fixed offsets to produce ties and gaps that fall exactly on rule thresholds.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from tests.rows import entries, make_event, item, to_epoch_micros, parse_timestamp

USERS = (
    None,
    "",
    "ann",
    "Ann",
    "ann ",
    "bob",
    "zoë",
    "a-b",
    *(f"user{n}" for n in range(14)),
)
CRAWLER = "crawler"
ACCOUNTS = (*[None] * 60, "", "undefined", "ann", "member1", "member2")
EVENT_NAMES = (
    *["page_view"] * 6,
    *["view_item", "add_to_cart", "begin_checkout", "purchase"] * 2,
    "refund",
    "view_search_results",
    "session_start",
    "sign_up",
    "Purchase",
    "",
)
EVENT_GAPS_SECONDS = (
    0,
    0,
    0.000001,
    0.999999,
    1,
    30,
    60,
    300,
    300.000001,
    900,
    1800,
    1800.000001,
)
URLS = (
    "https://shop.example",
    "https://shop.example/",
    "http://SHOP.example/?utm_source=x&gclid=1",
    "https://shop.example?x=1/y",
    "https://shop.example/a",
    "https://shop.example/a/#top?b=2",
    "https://shop.example/a//",
    "https://shop.example/b?utm=1&&UTMx&fbclid=",
    "https://shop.example/Ünï?q=" + "x" * 4000,
    "HTTPS://shop.example/c",
    "see https://other.example/d",
    "/relative\nline",
    "",
    7,
)
TRANSACTION_IDS = ("", "(not set)", "t1", "T1", 12, *(f"t{n}" for n in range(2, 60)))
AMOUNTS = (None, 0.0, 10.0, 10.01, 10.02, 19.99, 250.5, -10.0)


def _generate_struct(rng: Random, **choices: tuple) -> dict | None:
    """Return a struct with a randomly chosen value for each field, or occasionally None."""
    return (
        None
        if rng.random() < 0.08
        else {name: rng.choice(options) for name, options in choices.items()}
    )


def _generate_key_values(rng: Random, **choices: tuple) -> list[dict]:
    """Return key-value entries in which each key appears zero to two times, sometimes with a null or empty value."""
    pairs = [
        (key, rng.choice((*options * 4, None, {})))
        for key, options in [*choices.items(), (None, ("keyless",))]
        for _ in range(rng.choice((0, 1, 1, 1, 1, 1, 2)))
    ]
    return entries(*rng.sample(pairs, len(pairs)))


def _generate_items(rng: Random) -> list[dict] | None:
    def generate_item() -> dict | None:
        attributes = _generate_struct(
            rng,
            item_name=("Mug", "Mug", " mug", "", None),
            item_brand=("Acme", "ACME", "", None),
            item_category=("Home", "Toys", "", None),
            item_category3=("Cups", None),
        )
        item_id = rng.choice((None, "", "P1", "p1", "p2", "p3", "p4", "é5"))
        return attributes and item(
            item_id,
            rng.choice((1, 1, 2, 0, -1, None)),
            rng.choice(AMOUNTS),
            **attributes,
        )

    return rng.choice(
        (
            None,
            [],
            *([generate_item() for _ in range(size)] for size in (1, 1, 2, 3, 6)),
        )
    )


def _generate_context(rng: Random) -> dict:
    browsers = (
        "Chrome",
        " chrome",
        "Safari (in-app)",
        "Chrome Safari",
        "Edge",
        "Samsung Internet",
        "",
        None,
    )
    return {
        "device": _generate_struct(
            rng,
            category=("mobile", " Mobile ", "desktop", "tablet", "", None),
            operating_system=(
                "iOS",
                "Android",
                "Chrome OS",
                "Macintosh",
                "KaiOS",
                "(not set)",
                None,
            ),
            mobile_brand_name=("Acme", "", None),
            language=("en-us", "", None),
            is_limited_ad_tracking=("Yes", "TRUE", "1", "No", None),
            web_info=(
                _generate_struct(rng, browser=browsers, browser_version=("1", None)),
            ),
        ),
        "geo": _generate_struct(
            rng,
            country=(
                "France",
                " FRANCE",
                "Österreich",
                "côte d'ivoire",
                "(not set)",
                "",
                None,
            ),
            region=("île-de-france", "(not set)", None),
            city=("Évry", "st. john's", "", None),
            continent=("Europe", "", None),
        ),
        "traffic_source": _generate_struct(
            rng,
            source=(
                "(direct)",
                "Google ",
                "facebook",
                "https://blog.example/a_b",
                "/",
                "",
                None,
            ),
            medium=(
                "(none)",
                "CPC",
                "organic",
                "paid",
                "paid_social",
                "banner",
                "e-mail",
                "video",
                "",
                None,
            ),
            name=("spring", None),
        ),
        "platform": rng.choice(("WEB", "WEB", "IOS", "web", "WEB\n", "", None)),
        "stream_id": rng.choice(("web", "web", "app", None)),
        "user_id": rng.choice(ACCOUNTS),
    }


def _generate_event(
    rng: Random, event_time: datetime, user: str | None, session_id, context: dict
) -> dict:
    row = make_event(
        rng.choice(EVENT_NAMES),
        event_time,
        user,
        session_id,
        late=rng.choice((*[0] * 12, 1, 3, 4, 8, 15, -1)),
    )
    row["event_params"] += _generate_key_values(
        rng,
        page_location=URLS,
        page_title=("Home", "", 404),
        page_path=("/a",),
        page_referrer=("https://blog.example",),
        ga_session_number=(1, 2, "3"),
        engagement_time_msec=(
            (0,)
            if user == CRAWLER
            else (0, 9999, 10000, 2.5, -2.5, "5", {"float_value": 3.0})
        ),
        campaign=("", "", "", " Spring_Sale", 2021),
        content=("", "top banner"),
        term=("", "", "", "Mugs"),
        transaction_id=TRANSACTION_IDS,
        currency=("USD", "EUR", "usd", "", 978),
        search_term=("red  mug", " Red Mug ", "ÉTÉ", " ", 42, 1.5),
        search_results=(0, 3, "0"),
        value=(3, 4.5),
        load_seconds=({"float_value": 1.25}, 1.5),
    )
    if rng.random() < 0.04:
        row["event_params"] = rng.choice((None, [], [None]))
    properties = _generate_key_values(
        rng, loyalty_status=("gold", 1), total_purchases=(2, "2"), user_id=("member1",)
    )
    return (
        row
        | context
        | {
            "event_date": f"{event_time - timedelta(hours=5):%Y%m%d}",
            "event_server_timestamp_offset": rng.choice((None, -5, 0, 1000)),
            "user_properties": rng.choice((None, [], properties)),
            "ecommerce": _generate_struct(
                rng,
                purchase_revenue=AMOUNTS,
                purchase_revenue_in_usd=AMOUNTS,
                refund_value=AMOUNTS,
            ),
            "items": _generate_items(rng),
        }
    )


def _generate_session_events(
    rng: Random, start_date: str, num_days: int, num_sessions: int
) -> list[dict]:
    events = []
    for _ in range(num_sessions):
        user = CRAWLER if rng.random() < 0.3 else rng.choice(USERS)
        session_id = rng.choice((1, 2, 3, 4, 5, -1, None, "6"))
        context = _generate_context(rng)
        event_time = parse_timestamp(start_date) + timedelta(
            days=rng.randrange(num_days), hours=rng.choice((0, 10, 23.75))
        )
        for _ in range(rng.choice((1, 2, 5, 14))):
            event_time += timedelta(seconds=rng.choice(EVENT_GAPS_SECONDS))
            row = _generate_event(
                rng,
                event_time,
                user,
                session_id,
                _generate_context(rng) if rng.random() < 0.2 else context,
            )
            events.append(
                row
                | {"event_bundle_sequence_id": rng.getrandbits(40) if events else None}
            )
    return events


def _add_duplicates_and_invalid_rows(rng: Random, events: list[dict]) -> list[dict]:
    """Return the events plus exact duplicates, corrected redeliveries, and rows with a malformed date or shard suffix."""
    rows = events + rng.sample(events, len(events) // 20)
    for row in rng.sample(events, len(events) // 8):
        shard_date = datetime.strptime(row["table_suffix"], "%Y%m%d") + timedelta(
            days=rng.choice((0, 1, 5, 9, 30))
        )
        correction = {
            "table_suffix": f"{shard_date:%Y%m%d}",
            "event_date": rng.choice(
                (row["event_date"], row["event_date"], f"{shard_date:%Y%m%d}")
            ),
            "event_server_timestamp_offset": 2000,
            "geo": _generate_context(rng)["geo"],
            "items": _generate_items(rng),
        }
        rows.append(row | correction)
    for invalid_date in (
        "",
        "20210230",
        "2021-03-01",
        "2021031",
        "202103011",
        "20210301\n",
        "intraday_20210412",
    ):
        rows += [
            rng.choice(events) | {"event_date": invalid_date},
            rng.choice(events) | {"table_suffix": invalid_date},
        ]
    return rng.sample(rows, len(rows))


def _generate_export_lines(rng: Random, events: list[dict]) -> list[dict]:
    """Serialize archived events as JSON lines and add deliberately malformed records."""
    file_names = [f"events_{row['table_suffix']}/000000.json" for row in events]
    json_lines = [json.dumps(row, ensure_ascii=rng.random() < 0.5) for row in events]
    invalid_overrides = (
        {"event_name": None},
        {"event_timestamp": "1"},
        {"event_timestamp": 1.5},
        {"event_date": 20210120},
    )
    malformed_lines = [
        None,
        "",
        " ",
        "null",
        "[]",
        "{}",
        json_lines[0][:50],
        *(json.dumps(events[0] | override) for override in invalid_overrides),
    ]
    lines = [
        *zip(file_names, json_lines),
        *((file_names[0], line) for line in malformed_lines),
        ("notes.json", json_lines[1]),
        ("notes.json", "?"),
    ]
    return [
        {"line_id": line_id, "file_name": file_name, "line": line}
        for line_id, (file_name, line) in enumerate(lines)
    ]


def _generate_user_snapshots(rng: Random) -> list[dict]:
    rows = {}
    for _ in range(300):
        user, shard_date = rng.choice((*USERS[1:], "stranger")), parse_timestamp(
            "01-24"
        ) + timedelta(days=rng.randrange(78))
        last_touch_micros = rng.choice(
            (
                None,
                *(
                    to_epoch_micros(shard_date + timedelta(hours=hours))
                    for hours in (0, 10, 10, -14, -240)
                ),
            )
        )
        audiences = [
            _generate_struct(rng, id=(1, 2, 3, None), name=("Buyers", None))
            for _ in range(rng.randrange(4))
        ]
        rows[user, shard_date, last_touch_micros] = {
            "pseudo_user_id": user,
            "stream_id": rng.choice(("web", None)),
            "user_id": rng.choice(ACCOUNTS),
            "last_touch_timestamp": last_touch_micros,
            "user_properties": _generate_key_values(
                rng, loyalty_status=("gold", "silver", 1), subscription_status=("on",)
            ),
            "predictions": _generate_struct(
                rng, purchase_score_7d=(0.0, 0.1, 0.35, 0.7, 1.0, 1.5, -0.1, None)
            ),
            "audiences": rng.choice((None, audiences, audiences)),
            "user_ltv": _generate_struct(rng, revenue=AMOUNTS),
            "table_suffix": rng.choice((*[f"{shard_date:%Y%m%d}"] * 30, "latest")),
        }
    return [*rows.values(), *rng.sample(list(rows.values()), 20)]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all five source tables, keyed by table name."""
    rng = Random(seed)
    archived_events = _generate_session_events(rng, "01-20", 4, 10)
    daily_events = _generate_session_events(rng, "01-24", 78, 220)
    recent_events = _generate_session_events(rng, "04-08", 4, 30)
    intraday_only_events = _generate_session_events(rng, "04-11", 2, 15)
    raw_events = _add_duplicates_and_invalid_rows(
        rng, daily_events + recent_events + archived_events[:10]
    )
    return {
        "raw_events": [
            row for row in raw_events if not "20210412" <= row["table_suffix"] < "3"
        ],
        "intraday_events": _add_duplicates_and_invalid_rows(
            rng, recent_events[20:] + intraday_only_events
        ),
        "export_lines": _generate_export_lines(rng, archived_events),
        "user_snapshots": _generate_user_snapshots(rng),
        "eu_countries": [
            {"country": name}
            for name in ("France", " france ", "ÖSTERREICH", "(not set)", "")
        ],
    }
