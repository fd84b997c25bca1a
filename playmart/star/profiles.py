"""The three star schema profiles. They share table names but differ in transformation logic."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from playmart import schemas
from playmart.schemas import TableSpec
from playmart.star import dimensions, facts
from playmart.star.matching import EXACT, TOLERANT, MatchRule, SongIndex

TableBuilder = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Profile:
    """Builders and constraints for each star table, and whether a rejected load stops the run."""

    name: str
    rule: MatchRule
    anonymous_plays: bool
    assign_keys: facts.KeyAssigner
    users: TableBuilder
    songs: TableBuilder
    artists: TableBuilder
    time_per_play: bool
    tables: tuple[TableSpec, ...]
    stops_at_refusal: bool

    def spec(self, table_name: str) -> TableSpec:
        return next(spec for spec in self.tables if spec.name == table_name)

    def play_rows(self, events: DataFrame, catalog: DataFrame) -> DataFrame:
        return facts.play_rows(events, catalog, self.rule, self.anonymous_plays)

    def fact(
        self,
        events: DataFrame,
        catalog: DataFrame,
        id_offset: int = 0,
        repeats: SongIndex | None = None,
    ) -> DataFrame:
        """Return `play_rows` with keys assigned. `id_offset` is the number of play ids already issued.

        Pass `SongIndex.of_repeats` as `repeats` to reuse it across builds from the same catalogue.
        """
        if self.assign_keys is facts.assign_ordinal_hash_keys:
            return facts.build_fact_with_ordinal_keys(
                events, catalog, self.rule, self.anonymous_plays, repeats
            )
        return self.assign_keys(self.play_rows(events, catalog), id_offset)

    def time(self, fact_df: DataFrame) -> DataFrame:
        builder = (
            dimensions.time_per_play
            if self.time_per_play
            else dimensions.build_time_dimension
        )
        return builder(fact_df)


MAIN = Profile(
    name="main",
    rule=EXACT,
    anonymous_plays=False,
    assign_keys=facts.assign_ordinal_hash_keys,
    users=dimensions.get_latest_users,
    songs=dimensions.get_distinct_songs_with_id,
    artists=dimensions.get_distinct_artists_with_id,
    time_per_play=False,
    tables=(
        schemas.SONGPLAYS,
        schemas.USERS,
        schemas.SONGS,
        schemas.ARTISTS,
        schemas.TIME,
    ),
    stops_at_refusal=True,
)

TOLERANT_MATCH = replace(
    MAIN,
    name="tolerant",
    rule=TOLERANT,
    assign_keys=facts.assign_serial_keys,
    users=dimensions.get_distinct_known_users,
    tables=(schemas.SONGPLAYS.with_types(playid="bigint"), *MAIN.tables[1:]),
)

TEMPLATE = Profile(
    name="template",
    rule=EXACT,
    anonymous_plays=True,
    assign_keys=facts.assign_natural_hash_keys,
    users=dimensions.get_distinct_users,
    songs=dimensions.get_distinct_songs,
    artists=dimensions.get_distinct_artists,
    time_per_play=True,
    tables=(
        schemas.SONGPLAYS,
        schemas.USERS,
        schemas.SONGS,
        replace(schemas.ARTISTS, key=None, required=("artistid",)),
        schemas.TIME.with_types(month="string", weekday="string"),
    ),
    stops_at_refusal=False,
)

PROFILES = {profile.name: profile for profile in (MAIN, TOLERANT_MATCH, TEMPLATE)}
