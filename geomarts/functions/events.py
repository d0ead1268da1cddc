"""Event classification over flattened events (see ``sources.events.flatten_events``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def actor() -> Column:
    """Acting user: sender, else reactor, else subscriber. Registrations have none."""
    return F.coalesce(F.col("message_from"), F.col("reaction_from"), F.col("subscription_user"))


def event_kind() -> Column:
    """Kind of an event, read from which payload fields are set."""
    return (
        F.when(F.col("message_from").isNotNull(), F.lit("message"))
        .when(F.col("reaction_from").isNotNull(), F.lit("reaction"))
        .when(F.col("subscription_user").isNotNull(), F.lit("subscription"))
        .when(F.col("registration_user").isNotNull(), F.lit("registration"))
    )


def event_flags() -> list[Column]:
    """Three independent 0/1 activity flags; a reaction carrying a message id is both."""
    return [
        F.col("message_id").isNotNull().cast("int").alias("is_msg"),
        F.col("reaction_from").isNotNull().cast("int").alias("is_react"),
        F.col("subscription_user").isNotNull().cast("int").alias("is_sub"),
    ]


def content_hash(*fields: str) -> Column:
    """SHA-256 of some columns as JSON text. NULL fields are left out of the text,
    and doubles and timestamps print exactly, to the microsecond, so equal hashes
    mean equal content, NULL equal to NULL."""
    exact = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.sha2(F.to_json(F.struct(*fields), exact), 256)
