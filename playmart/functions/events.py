"""Predicates, keys and aggregates for plays, users and sessions, shared by all jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.text import normalise_text

PLAY_PAGE = "NextSong"
OFFER_PAGE = "Upgrade"
UPGRADE_PAGE = "Submit Upgrade"
DOWNGRADE_PAGE = "Submit Downgrade"
ANONYMOUS_USER = 0

# Session ids are not unique across users.
SESSION_KEY = ("userid", "sessionid")
TRACK_KEY = ("artist", "song")


def is_play() -> Column:
    """Check whether the event is a play by any user. Page names are case-sensitive."""
    return F.col("page") == PLAY_PAGE


def is_known_user() -> Column:
    """Check that the event's user id is neither null nor the anonymous id."""
    return F.col("userid") != ANONYMOUS_USER


def is_known_play() -> Column:
    """Check whether the event is a play by a known user."""
    return is_play() & is_known_user()


def all_not_null(*columns: str) -> Column:
    """Check that all `columns` are non-null. Unlike `dropna`, pushes down to the Parquet scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def play_and_listener_aggs() -> list[Column]:
    """Return aggregate expressions for the play count and the distinct user count."""
    return [F.count("*").alias("plays"), F.count_distinct("userid").alias("listeners")]


def normalised_track() -> list[Column]:
    """Return the `TRACK_KEY` columns, trimmed and lowercased."""
    return [normalise_text(name).alias(name) for name in TRACK_KEY]
