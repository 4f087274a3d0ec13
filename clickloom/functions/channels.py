"""Marketing channel classification based on a visit's source, medium, campaign and term."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions import ColumnOrName, as_column
from clickloom.functions.text import null_if_empty

# Known sources and mediums by category.
DIRECT_SOURCES = ("(direct)", "direct", "")
SEARCH_ENGINES = ("google", "bing", "yahoo", "baidu", "duckduckgo")
SOCIAL_SOURCES = (
    "facebook",
    "fb",
    "instagram",
    "ig",
    "tiktok",
    "twitter",
    "x",
    "linkedin",
    "pinterest",
    "youtube",
    "yt",
    "snapchat",
    "reddit",
    "quora",
    "threads",
    "wechat",
    "weibo",
    "vk",
    "line",
)
SOCIAL_MEDIUMS = ("social", "social-network", "social-media", "sm")

# Channels in order of precedence, each with an optional regex matched anywhere in the medium.
MEDIUM_PATTERNS = {
    "Direct": None,
    "Paid Social": "paid[-_ ]?social",
    "Organic Social": None,
    "Paid Search": "cpc|ppc|paid-?search|sem",
    "Organic Search": "organic|seo",
    "Display": "display|banner|cpm",
    "Video": "video|cpv|trueview",
    "Email": "e-?mail|newsletter",
    "Affiliates": "affiliate",
    "Referral": "referral",
}
UNASSIGNED = "Unassigned"
CHANNELS = (*MEDIUM_PATTERNS, UNASSIGNED)

# Affiliates and unassigned traffic count as neither paid nor non-paid.
PAID_CHANNELS = ("Paid Search", "Paid Social", "Display", "Video")
NONPAID_CHANNELS = ("Organic Search", "Organic Social", "Referral", "Email", "Direct")


def extract_source_host(source: ColumnOrName) -> Column:
    """Return the host if the source is a URL, otherwise the source itself."""
    return F.coalesce(
        null_if_empty(F.regexp_extract(source, "^(?:https?://)?([^/]+)", 1)), source
    )


def channel_grouping(
    source: ColumnOrName = "source",
    medium: ColumnOrName = "medium",
    campaign: ColumnOrName = "campaign",
    term: ColumnOrName = "term",
) -> Column:
    """Return the first matching channel. All four inputs must already be normalised."""
    source, medium, campaign, term = map(as_column, (source, medium, campaign, term))
    is_social_source = source.isin(*SOCIAL_SOURCES)
    additional_rules = {
        "Direct": (campaign == "")
        & (term == "")
        & ((medium == "(none)") | source.isin(*DIRECT_SOURCES)),
        "Paid Social": is_social_source & medium.rlike(MEDIUM_PATTERNS["Display"]),
        "Organic Social": is_social_source | medium.isin(*SOCIAL_MEDIUMS),
        "Paid Search": (medium == "paid") & source.isin(*SEARCH_ENGINES),
        "Referral": (medium == "")
        & (campaign == "")
        & ~extract_source_host(source).isin(*DIRECT_SOURCES),
    }
    candidates = []
    for channel, pattern in MEDIUM_PATTERNS.items():
        if pattern:
            candidates.append(F.when(medium.rlike(pattern), channel))
        if channel in additional_rules:
            candidates.append(F.when(additional_rules[channel], channel))
    return F.coalesce(*candidates, F.lit(UNASSIGNED))
