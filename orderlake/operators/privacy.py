"""Sharing the feed without personal data: tokens in place of customer ids and emails."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.schemas import FEED_COLUMNS

_BLOCK = 64


def keyed_token(value: Column, secret: str, purpose: str) -> Column:
    """HMAC-SHA-256 of a text as hex, null for null. Tokens made for different purposes can't be
    matched with each other."""
    key = hashlib.sha256(f"{purpose}:{secret}".encode()).digest().ljust(_BLOCK, b"\0")
    inner, outer = bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)
    digest = F.unhex(F.sha2(F.concat(F.lit(inner), F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(outer), digest), 256)


def pseudonymize(feed: DataFrame, secret: str) -> DataFrame:
    """Feed records without name and city, with ``customer_token`` and ``email_token`` in place of
    the customer id and the email (trimmed and lower-cased). Equal values have equal tokens in all
    records, so orders still join to their customer; without the secret no token can be traced.
    The key that comes from the secret is part of the query plan, so plans and event logs of this
    job need the same protection."""
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    tokens = {
        "customer_id": keyed_token(F.col("customer_id"), secret, "customer").alias("customer_token"),
        "email": keyed_token(email, secret, "email").alias("email_token"),
    }
    return feed.select("file_id", "line_no", *[tokens.get(c, F.col(c)) for c in FEED_COLUMNS if c not in ("name", "city")])
