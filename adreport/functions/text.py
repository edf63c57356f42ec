"""String expressions for URL encoding, ASCII case conversion, whitespace normalization and URL parsing."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive spaces, tabs and line breaks into a single space, and trim the result."""
    return F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " "))


def form_encode(text: Column | str) -> Column:
    """URL-encode a query value. Letters, digits and ``_.-~`` are unchanged, and spaces become ``+``.

    Spark's ``url_encode`` follows an older standard, which preserves ``*`` and escapes ``~``.
    """
    encoded = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def url_scheme(url: Column | str) -> Column:
    return null_if_empty(ascii_lower(F.regexp_extract(url, r"^([A-Za-z]+)://", 1)))


def url_host(url: Column | str) -> Column:
    """Extract the host without user info or port. ``parse_url`` would reject the macros in tracking URLs."""
    authority = F.regexp_extract(url, r"^[A-Za-z]+://([^/?#]*)", 1)
    host = F.regexp_replace(F.substring_index(authority, "@", -1), r":[0-9]*\z", "")
    return null_if_empty(ascii_lower(host))
