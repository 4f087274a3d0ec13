"""URL canonicalisation, which maps all URLs for the same page to a single key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions import ColumnOrName

# Name patterns for tracking-only query parameters: UTM parameters and ad network click IDs.
TRACKING_PARAMETERS = ("utm[^=&]+", "gclid", "fbclid", "msclkid")

_TRACKING_PARAM_PATTERN = f"(?i)&(?:{'|'.join(TRACKING_PARAMETERS)})(?:=[^&]*)?(?![^&])"


def page_domain(url: ColumnOrName) -> Column:
    """Return the lowercased host of an http(s) URL, or an empty string for any other text."""
    return F.lower(F.regexp_extract(url, "^https?://([^/]+)", 1))


def page_path(url: ColumnOrName) -> Column:
    """Return the URL path with one trailing slash removed, or '/' for a root or missing path."""
    relative_path = F.regexp_extract(url, r"^https?://[^/]+/([^?#]*?)/?(?:[?#]|\z)", 1)
    return F.concat(F.lit("/"), relative_path)


def page_query(url: ColumnOrName) -> Column:
    """Return the query string without tracking parameters, preserving the order of the rest."""
    prefixed_query = F.concat(F.lit("&"), F.regexp_extract(url, r"\?([^#]*)", 1))
    return F.substr(
        F.regexp_replace(prefixed_query, _TRACKING_PARAM_PATTERN, ""), F.lit(2)
    )


def page_key(url: ColumnOrName) -> Column:
    """Return the surrogate key of the URL's canonical page, or null if the URL is null."""
    separator = F.lit("|")
    return F.md5(
        F.concat(
            page_domain(url), separator, page_path(url), separator, page_query(url)
        )
    )


def canonical_page_columns(url: ColumnOrName) -> list[Column]:
    """Return the canonical page key and its domain, path and query components."""
    return [
        page_key(url).alias("page_key"),
        page_domain(url).alias("page_domain"),
        page_path(url).alias("page_path"),
        page_query(url).alias("page_query_clean"),
    ]
