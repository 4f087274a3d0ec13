"""Tests for routing events to typed tables or quarantine, with hand-computed expected results."""

import pytest
from pyspark.sql import functions as F

from clickloom.quality.queries import tracking_plan_tables
from clickloom.quality.tracking_plan import PlanTables, Requirement, key_columns
from tests.rows import entries, make_event, values

TRACKING_PLAN = {
    "rate": Requirement("int", ["stars", ("note.text", "string")]),
    "share": Requirement("auto", ["network"]),
}


def test_routes_events_by_name_and_validity_and_overwrites_previous_output(
    spark, source_of, tmp_path
):
    source = source_of(
        make_event(
            "rate",
            user="ann",
            event_params=entries(("stars", "five"), ("stars", 5), ("note.text", "")),
        ),
        make_event("rate", user="bob", params={"stars": "four", "note.text": "fine"}),
        make_event("rate", user="cy", event_params=None),
        make_event("share", user="di", params={"network": 7}),
        make_event("Share", user="ed"),
    )
    report_df = tracking_plan_tables(spark, source, TRACKING_PLAN, str(tmp_path))
    tables = PlanTables(spark, str(tmp_path), TRACKING_PLAN)
    assert values(report_df.drop("event_id", "event_date_dt")) == [
        ("rate", False, "", "", 5, "", None),
        ("rate", True, "", "stars", None, "fine", None),
        ("rate", True, "stars,note.text", "", None, None, None),
        ("share", False, "", "", None, None, "7"),
    ]
    assert "network" not in tables.typed["rate"].read().columns
    assert values(tables.typed["rate"].read(), "user_pseudo_id", "stars") == [
        ("ann", 5)
    ]
    assert values(
        tables.quarantine.read(), "user_pseudo_id", F.array_size("event_params")
    ) == [("bob", 3), ("cy", None)]

    assert tracking_plan_tables(
        spark, source_of(make_event("scroll")), TRACKING_PLAN, str(tmp_path)
    ).isEmpty()


@pytest.mark.parametrize("key", [("stars", "string"), "event_id"])
def test_key_columns_rejects_conflicting_types_and_reserved_names(key):
    with pytest.raises(ValueError, match="the key"):
        key_columns(TRACKING_PLAN | {"vote": Requirement("int", [key])})
