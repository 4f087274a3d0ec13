"""Test column expressions against hand-computed values."""

from datetime import date, datetime
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from clickloom.functions import channels, keys, numbers, params, text, times, urls
from clickloom.sources.export import Sources
from tests.rows import entries, make_event, parse_timestamp, values


@pytest.fixture
def evaluate(spark):
    return lambda *columns: values(spark.range(1, numPartitions=1).select(*columns))[0]


def literal(value):
    return F.lit(value).cast("string")


def test_surrogate_key_concatenates_columns_and_distinguishes_null_from_empty(evaluate):
    key, null_key, empty_key = evaluate(
        keys.surrogate_key(F.lit("a"), F.lit(7), F.lit(date(2021, 3, 1))),
        keys.surrogate_key(literal(None)),
        keys.surrogate_key(literal("")),
    )
    assert key == md5(b"a-7-2021-03-01").hexdigest()
    assert null_key == md5(keys.NULL_KEY_PLACEHOLDER.encode()).hexdigest() != empty_key


@pytest.mark.parametrize(
    ("url", "parts"),
    [
        ("https://Shop.Example/A/b/?x=1#top", ("shop.example", "/A/b", "x=1")),
        ("http://shop.example", ("shop.example", "/", "")),
        ("https://shop.example/", ("shop.example", "/", "")),
        ("https://shop.example/a//", ("shop.example", "/a/", "")),
        ("https://shop.example?x=1/y", ("shop.example?x=1", "/y", "x=1/y")),
        (
            "https://h/p?UTM_source=a&b=2&gclid=&utmz&utm=1&&xgclid=3",
            ("h", "/p", "b=2&utm=1&&xgclid=3"),
        ),
        ("https://h/p#frag?q=1", ("h", "/p", "q=1")),
        ("HTTPS://h/p?q=1", ("", "/", "q=1")),
        ("", ("", "/", "")),
    ],
)
def test_canonical_page(evaluate, url, parts):
    assert evaluate(*urls.canonical_page_columns(literal(url))) == (
        md5("|".join(parts).encode()).hexdigest(),
        *parts,
    )


def test_canonical_page_is_null_for_null_url(evaluate):
    assert evaluate(*urls.canonical_page_columns(literal(None))) == (None,) * 4


@pytest.mark.parametrize(
    ("source", "medium", "campaign", "channel"),
    [
        ("(direct)", "(none)", "", "Direct"),
        ("", "cpc", "", "Direct"),
        ("(direct)", "(none)", "spring", "Unassigned"),
        ("blog", "paid social", "", "Paid Social"),
        ("facebook", "cpm", "", "Paid Social"),
        ("facebook", "cpc", "", "Organic Social"),
        ("blog", "sm", "", "Organic Social"),
        ("google", "paid", "", "Paid Search"),
        ("blog", "paid", "", "Unassigned"),
        ("blog", "advertisement", "", "Paid Search"),
        ("bing", "organic", "", "Organic Search"),
        ("blog", "banner", "", "Display"),
        ("blog", "trueview", "", "Video"),
        ("list", "e-mail", "", "Email"),
        ("partner", "affiliates", "", "Affiliates"),
        ("https://blog.example/post", "", "", "Referral"),
        ("https://direct/post", "", "", "Unassigned"),
    ],
)
def test_channel_grouping_uses_first_matching_rule(
    evaluate, source, medium, campaign, channel
):
    assert evaluate(
        channels.channel_grouping(*map(F.lit, (source, medium, campaign, "")))
    ) == (channel,)


def test_title_case_capitalizes_after_each_delimiter(evaluate):
    names = ("a_b c-d.com (direct)", "côte d'ivoire", "évry/2nd", "", None)
    expected = ("A_B C-D.Com (Direct)", "Côte D'ivoire", "Évry/2nd", "", None)
    assert evaluate(*(text.title_case(literal(name)) for name in names)) == expected


def test_parse_compact_date_accepts_only_valid_yyyymmdd(evaluate):
    invalid_dates = (
        "20210229",
        "20211301",
        "20210100",
        "2021-03-01",
        "2021031",
        "2021031 ",
        "+2021031",
        "20210301\n",
        "",
        None,
    )
    actual = evaluate(
        *(
            times.parse_compact_date(literal(day))
            for day in ("20200229", *invalid_dates)
        )
    )
    assert actual == (date(2020, 2, 29), *[None] * len(invalid_dates))


@pytest.mark.parametrize(
    ("day", "start_month", "expected"),
    [
        (date(2025, 2, 10), 4, (2025, 11, 4, date(2024, 4, 1), date(2025, 3, 31))),
        (date(2025, 4, 1), 4, (2026, 1, 1, date(2025, 4, 1), date(2026, 3, 31))),
        (date(2023, 12, 31), 3, (2024, 10, 4, date(2023, 3, 1), date(2024, 2, 29))),
        (date(2021, 12, 31), 1, (2021, 12, 4, date(2021, 1, 1), date(2021, 12, 31))),
    ],
)
def test_fiscal_calendar(evaluate, day, start_month, expected):
    assert evaluate(*times.fiscal_calendar_columns(F.lit(day), start_month)) == expected


def test_fiscal_calendar_rejects_invalid_start_month():
    with pytest.raises(ValueError, match="from 1 to 12"):
        times.fiscal_calendar_columns("date", 13)


def test_seconds_between_counts_whole_elapsed_seconds(evaluate):
    start = times.timestamp_literal(parse_timestamp("03-01 10:00:00.9"))
    end = times.timestamp_literal(parse_timestamp("03-01 10:00:02.1"))
    assert evaluate(times.seconds_between(start, end)) == (1,)


def test_utc_date_ignores_session_time_zone(spark):
    auckland_spark = spark.newSession()
    auckland_spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    timestamps = (
        parse_timestamp("03-01 23:59:59.999999"),
        datetime(1969, 12, 31, 23, 59),
    )
    dates_df = auckland_spark.range(1).select(
        *(times.utc_date(times.timestamp_literal(ts)) for ts in timestamps)
    )
    assert values(dates_df) == [(date(2021, 3, 1), date(1969, 12, 31))]


def test_micros_to_timestamps_converts_and_adds_utc_suffix(spark):
    converted_df = spark.range(1614556800000001, 1614556800000002).select(
        times.micros_to_timestamps("id")
    )
    assert values(converted_df, "id_utc") == [
        (parse_timestamp("03-01 00:00:00.000001"),)
    ]


def test_param_extraction_uses_first_entry_and_compatible_value_field(spark, source_of):
    event_params = entries(
        ("title", 404),
        ("title", "later"),
        ("gone", None),
        ("gone", "x"),
        ("up", 2.5),
        ("down", -2.5),
    )
    export = Sources(
        spark,
        source_of(
            make_event(event_params=event_params),
            make_event(event_params=[]),
            make_event(event_params=None),
        ),
    )
    result_df = export.raw_events.select(
        params.param_text("title"),
        params.param_slot("title", "string"),
        params.param_text("gone"),
        params.param_integer("up"),
        params.param_integer("down"),
    )
    assert values(result_df) == [(None,) * 5, (None,) * 5, ("404", None, None, 3, -3)]


def test_numeric_helpers_preserve_nulls(evaluate):
    null_long = F.lit(None).cast("long")
    assert evaluate(*map(numbers.at_least_zero, (null_long, F.lit(-2), F.lit(2)))) == (
        None,
        0,
        2,
    )
    arrays = (F.array(null_long), F.array(F.lit(2), null_long, F.lit(3)))
    assert evaluate(*(numbers.array_sum(array, "long") for array in arrays)) == (
        None,
        5,
    )
