"""Grouping and display labels for reports, at the same grain as their dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import ColumnOrName
from clickloom.functions.keys import DEVICE_KEY_COLUMNS, GEO_KEY_COLUMNS
from clickloom.functions.text import title_case, normalize_label, null_if_empty
from clickloom.operators.joins import lookup
from clickloom.staging.items import CATEGORY_COLUMNS

# The export's placeholders for unknown values, after normalization.
UNKNOWN_VALUES = ("", "(not set)")

# Maps each OS family to a regex matched against the normalized OS name.
OS_FAMILIES = {
    "ios": r"\b(ios|ipados|iphone)",
    "android": "android",
    "windows": "windows",
    "macos": "macintosh|mac ?os|os x",
    "chromeos": "chrome ?os",
    "linux": "linux|ubuntu",
}


def build_geo_labels(geo: DataFrame, eu_members: DataFrame) -> DataFrame:
    """Return display names, geographic granularity and EU membership for each row of `dim_geo`."""
    is_known = {level: ~F.col(level).isin(*UNKNOWN_VALUES) for level in GEO_KEY_COLUMNS}
    eu_countries = eu_members.select(
        normalize_label("country").alias("country"), F.lit(True).alias("listed")
    ).distinct()
    scope_cases = [
        F.when(is_known[level], level) for level in reversed(GEO_KEY_COLUMNS)
    ]
    return lookup(geo, eu_countries, ["country"]).select(
        *GEO_KEY_COLUMNS,
        "geo_key",
        *(
            F.when(is_known[level], title_case(level)).alias(f"{level}_display")
            for level in GEO_KEY_COLUMNS
        ),
        F.coalesce(*scope_cases, F.lit("unknown")).alias("geo_scope"),
        (is_known["country"] & F.col("listed").isNotNull()).alias("is_eu_member"),
    )


def build_device_labels(devices: DataFrame) -> DataFrame:
    """Return the OS family, browser family and language tag for each row of `dim_device`."""
    os_name = F.col("os")
    family_cases = [
        F.when(os_name.rlike(pattern), family)
        for family, pattern in OS_FAMILIES.items()
    ]
    return devices.select(
        *DEVICE_KEY_COLUMNS,
        "device_key",
        F.coalesce(
            *family_cases,
            F.when(os_name.isin(*UNKNOWN_VALUES), "unknown"),
            F.lit("other"),
        ).alias("os_family"),
        "browser_family",
        F.upper(F.trim("language")).alias("language_display"),
    )


def category_label_columns(
    categories: Sequence[ColumnOrName] = CATEGORY_COLUMNS,
) -> list[Column]:
    """Return a product's top-down category path and leaf category, skipping null levels."""
    non_null_categories = F.array_compact(F.array(*categories))
    return [
        null_if_empty(F.array_join(non_null_categories, " > ")).alias("category_path"),
        F.try_element_at(non_null_categories, F.lit(-1)).alias("category_leaf"),
    ]


def build_item_labels(products: DataFrame) -> DataFrame:
    """Return normalized labels for each row of `dim_items`, so that spelling variants group together."""
    attributes = ("name", "brand", "variant")
    normalized_columns = [
        null_if_empty(normalize_label(f"item_{attr}_latest")).alias(f"item_{attr}_norm")
        for attr in attributes
    ]
    return products.select(
        "item_key", "product_item_id", *normalized_columns, *category_label_columns()
    )
