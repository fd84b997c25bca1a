"""Column expressions for logged text: titles, artist names and user agents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LATIN_1 = "ISO-8859-1"

# Only Latin-1 characters, at least one of them outside ASCII.
_MAY_BE_MISENCODED = r"\A[\x00-\x7F]*+[\x80-\xFF][\x00-\xFF]*+\z"


def normalise_text(text: Column | str) -> Column:
    """Lowercase and trim spaces. Tabs and non-breaking spaces are preserved."""
    return F.lower(F.trim(text))


def extract_platform(user_agent: Column) -> Column:
    """Return the first item inside a user agent's parentheses, or 'unknown'."""
    platform = F.trim(F.regexp_extract(user_agent, r"\(([^;)]*)", 1))
    return F.coalesce(F.nullif(platform, F.lit("")), F.lit("unknown"))


def repair_encoding(text: Column) -> Column:
    """Repair UTF-8 decoded as Latin-1 (mojibake), returning a struct of `repaired` and `rounds`.

    Each incorrect decoding turns a non-ASCII character into at least two, so the number of repair
    rounds is bounded by the logarithm of the text length.
    """

    def repair_once(state: Column, _: Column) -> Column:
        decoded = F.when(
            state["repaired"].rlike(_MAY_BE_MISENCODED),
            F.try_validate_utf8(F.encode(state["repaired"], LATIN_1).cast("string")),
        )
        return F.when(decoded.isNull(), state).otherwise(
            F.struct(decoded.alias("repaired"), (state["rounds"] + 1).alias("rounds"))
        )

    attempts = F.sequence(F.lit(0), F.log2(F.length(text) + 1).cast("int"))
    initial_state = F.struct(text.alias("repaired"), F.lit(0).alias("rounds"))
    return F.aggregate(attempts, initial_state, repair_once)
