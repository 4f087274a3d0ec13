"""Warehouse model definitions: dependencies, build functions and incremental update strategies."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from clickloom.core import activity, dimensions, orders
from clickloom.core.layouts import LAYOUTS
from clickloom.functions.times import utc_midnight
from clickloom.marts import (
    attribution,
    audience,
    behavior,
    commerce,
    company,
    content,
    marketing,
)
from clickloom.plans import incremental
from clickloom.settings import Settings
from clickloom.sources.tables import Layout
from clickloom.staging import events
from clickloom.staging.items import stage_items
from clickloom.staging.users import stage_users


@dataclass(frozen=True)
class RunContext:
    """Inputs for a warehouse run. `today` is the last shard date to read, or None if there are no shards.

    `ahead` holds the target table in the rare case that it has already loaded shards after `today`.
    """

    export: DataFrame
    today: date | None
    settings: Settings
    archive: DataFrame | None = None
    ahead: DataFrame | None = None


@dataclass(frozen=True)
class Model:
    """A materialized table. `build` and `updates` take the run context, then the dependencies in `needs`.

    A model with `updates` is incremental: daily runs upsert those rows instead of rebuilding the table.
    `from_tables` is `build` without the run context, for models that depend only on other tables.
    `gathered` means the rows are already clustered by partition and are written without another shuffle.
    """

    needs: tuple[str, ...]
    build: Callable[..., DataFrame]
    updates: Callable[..., DataFrame] | None = None
    from_tables: Callable[..., DataFrame] | None = None
    gathered: bool = False


def _build_dim_date(run: RunContext) -> DataFrame:
    settings = run.settings
    return dimensions.dim_date(
        run.export.sparkSession,
        run.today,
        settings.calendar_start,
        settings.calendar_days_ahead,
        settings.fiscal_start_month,
    )


def _build_dim_items(run: RunContext, items: DataFrame) -> DataFrame:
    as_of = run.settings.items_as_of or utc_midnight(
        run.today or run.settings.start_date
    )
    return dimensions.dim_items(items, as_of, run.settings.items_active_days)


def _build_fiscal_revenue(run: RunContext, placed: DataFrame) -> DataFrame:
    return company.fiscal_revenue(placed, run.settings.fiscal_start_month)


def _derived_model(
    build: Callable,
    *needs: str,
    updates: Callable | None = None,
    gathered: bool = False,
) -> Model:
    return Model(
        needs,
        build=lambda run, *tables: build(*tables),
        updates=updates
        and (lambda run, *tables: updates(*tables, run.today, run.settings)),
        from_tables=build,
        gathered=gathered,
    )


# Views are recomputed from stg_events on every read.
VIEWS = {"stg_items": stage_items, "stg_users": stage_users}

STAGING = {
    "stg_events": Model(
        needs=(),
        build=lambda run: incremental.build_staging_rows(
            run.export, run.settings.start_date, run.today, run.archive
        ),
        updates=lambda run: incremental.build_staging_updates(
            run.export, run.today, run.settings, run.ahead
        ),
        gathered=True,
    ),
}

# Models are listed in dependency order.
CORE = {
    "dim_date": Model((), _build_dim_date),
    "dim_device": _derived_model(dimensions.dim_device, "stg_events"),
    "dim_geo": _derived_model(dimensions.dim_geo, "stg_events"),
    "dim_items": Model(("stg_items",), _build_dim_items),
    "dim_page": _derived_model(dimensions.dim_page, "stg_events"),
    "dim_traffic": _derived_model(dimensions.dim_traffic, "stg_events"),
    "dim_user": _derived_model(dimensions.dim_user, "stg_events"),
    "fact_event": _derived_model(
        activity.fact_event,
        "stg_events",
        updates=incremental.event_updates,
        gathered=True,
    ),
    "fact_pageview": Model(
        needs=("stg_events",),
        build=lambda run, events_df: activity.fact_pageview(events_df, by_day=True),
        updates=lambda run, events_df: incremental.pageview_updates(
            events_df, run.today, run.settings
        ),
        from_tables=activity.fact_pageview,
        gathered=True,
    ),
    "fact_sessions": Model(
        needs=("stg_events",),
        build=lambda run, events_df: activity.fact_sessions(events_df, by_day=True),
        updates=lambda run, events_df: incremental.session_updates(
            events_df, run.today, run.settings, by_day=True
        ),
        from_tables=activity.fact_sessions,
        gathered=True,
    ),
    "fact_order": _derived_model(
        orders.fact_order, "stg_events", updates=incremental.order_updates
    ),
    "fact_order_item": _derived_model(
        orders.fact_order_item,
        "stg_events",
        "dim_items",
        updates=incremental.order_item_updates,
    ),
}

COMPANY_MARTS = {
    "daily_kpis": _derived_model(
        company.daily_kpis, "fact_sessions", "fact_order", "dim_user"
    ),
    "revenue_cube": _derived_model(
        company.revenue_cube, "fact_order", "dim_traffic", "dim_device", "dim_geo"
    ),
    "fiscal_period_revenue": Model(("fact_order",), _build_fiscal_revenue),
    "daily_revenue_usd": _derived_model(
        company.revenue_in_usd, "fact_order", "stg_events"
    ),
    "rolling_active_users": _derived_model(audience.rolling_active_users, "stg_events"),
}

MARKETING_MARTS = {
    "campaign_performance": _derived_model(
        marketing.campaign_performance, "fact_sessions"
    ),
    "landing_page_performance": _derived_model(
        marketing.landing_page_performance, "fact_sessions", "dim_page"
    ),
    "acquisition_cohort_value": _derived_model(
        marketing.cohort_value, "fact_sessions", "fact_order"
    ),
    "customer_rfm": _derived_model(marketing.customer_rfm, "fact_order"),
    "last_touch_attribution": _derived_model(
        attribution.last_touch, "fact_sessions", "fact_order"
    ),
    "multi_touch_attribution": _derived_model(
        attribution.multi_touch, "fact_sessions", "fact_order"
    ),
    "markov_attribution": _derived_model(attribution.markov, "fact_sessions"),
}

PRODUCT_MARTS = {
    "purchase_funnel": _derived_model(behavior.funnel, "stg_events"),
    "weekly_retention": _derived_model(audience.weekly_retention, "stg_events"),
    "feature_adoption": _derived_model(audience.feature_adoption, "stg_events"),
    "site_search_terms": _derived_model(behavior.search_terms, "stg_events"),
    "page_performance": _derived_model(content.page_performance, "fact_pageview"),
    "page_transitions": _derived_model(content.next_pages, "fact_pageview"),
    "product_performance": _derived_model(
        commerce.product_performance, "stg_items", "fact_order_item"
    ),
    "cart_abandonment": _derived_model(commerce.cart_outcomes, "stg_events"),
    "basket_pairs": _derived_model(commerce.basket_pairs, "fact_order_item"),
}

MARTS = COMPANY_MARTS | MARKETING_MARTS | PRODUCT_MARTS
MODELS = STAGING | CORE | MARTS

LAYERS = {"staging": (*STAGING, *VIEWS), "core": tuple(CORE), "marts": tuple(MARTS)}
TABLE_NAMES = tuple(name for names in LAYERS.values() for name in names)

# Selectors that expand to multiple tables.
GROUPS = LAYERS | {
    "incremental": tuple(name for name, model in MODELS.items() if model.updates),
    "marts.company": tuple(COMPANY_MARTS),
    "marts.marketing": tuple(MARKETING_MARTS),
    "marts.product": tuple(PRODUCT_MARTS),
}
STAR_SCHEMA = ("staging", "core")


def get_layout(name: str) -> Layout:
    return events.LAYOUT if name == "stg_events" else LAYOUTS.get(name, Layout())


def stored_as(name: str) -> str:
    """Return the physical table name: stg_events for a view, otherwise `name` itself."""
    return "stg_events" if name in VIEWS else name


def resolve_tables(select: Iterable[str]) -> set[str]:
    """Expand table and group selectors into a set of table names."""
    tables = {table for name in select for table in GROUPS.get(name, [name])}
    if unknown := tables.difference(TABLE_NAMES):
        raise ValueError(f"no such tables or groups: {sorted(unknown)}")
    return tables


def resolve_models(select: Iterable[str], upstream: bool) -> list[str]:
    """Return the selected models in dependency order, optionally including upstream models."""
    selected = resolve_tables(select)
    if upstream:
        selected = {stored_as(name) for name in selected}
        for name in reversed(MODELS):
            if name in selected:
                selected.update(
                    stored_as(dependency) for dependency in MODELS[name].needs
                )
    return [name for name in MODELS if name in selected]


def derive_table(name: str, events_df: DataFrame, run: RunContext) -> DataFrame:
    """Compute a full build of a table from the given staged events, without writing anything."""
    if stored_as(name) == "stg_events":
        return VIEWS[name](events_df) if name in VIEWS else events_df
    model = MODELS[name]
    tables = [derive_table(dependency, events_df, run) for dependency in model.needs]
    return (
        model.from_tables(*tables) if model.from_tables else model.build(run, *tables)
    )
