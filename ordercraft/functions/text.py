"""Parsing of the free text the ordering and courier apps write.

Every function returns a Column built from built-in Spark expressions, so the
work stays in the JVM and inside whole-stage code generation where Spark allows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One id token of a comma-separated list: optional white space, an optional sign
# and decimal digits, optional white space, bounded by commas or the text ends.
_ID_TOKEN = r"(?:^|,)\s*([+-]?[0-9]+)\s*(?=,|$)"
_WHOLE_INT = r"^[+-]?[0-9]+$"
_PICKUP_FORMAT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DISTANCE = r"^([0-9]+(?:\.[0-9]+)?)(?:km)?$"
_DURATION = r"^([0-9]+)(?:minutes?|mins)?$"
_WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(text: Column) -> Column:
    """The text without white space of any kind at its ends."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def id_list(text: Column | str) -> Column:
    """Comma-separated ids as ``array<int>``: trimmed integer tokens within INT range,
    in order with repeats. NULL, blank, 'null' and junk tokens give no id, so a
    missing list is the empty array, never NULL."""
    tokens = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(_ID_TOKEN), 1)
    return F.array_compact(tokens.try_cast("array<int>"))


def is_missing(text: Column | str) -> Column:
    """True for SQL NULL, blank text and 'null' in any case."""
    t = trimmed(_col(text))
    return _col(text).isNull() | (t == "") | (F.lower(t) == "null")


def is_null_text(text: Column | str) -> Column:
    return F.coalesce(F.lower(trimmed(_col(text))) == "null", F.lit(False))


def is_blank(text: Column | str) -> Column:
    return F.coalesce(_col(text).rlike(r"^\s*$"), F.lit(False))


def is_present(text: Column | str) -> Column:
    """Not NULL, not blank and not the 'null' placeholder."""
    return _col(text).isNotNull() & ~is_blank(text) & ~is_null_text(text)


def has_bad_id_token(text: Column | str) -> Column:
    """True when any comma-separated token, trimmed, is not an integer (empty tokens included)."""
    return F.exists(F.split(_col(text), ","), lambda t: ~trimmed(t).rlike(_WHOLE_INT))


def _squeezed(text: Column | str) -> Column:
    """The text lower-cased with every white-space character removed (character maps, no regex)."""
    return F.lower(F.translate(_col(text), _WHITE_SPACE, ""))


def parse_pickup(text: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text as ``timestamp_ntz``; anything else, or an impossible date, is NULL."""
    c = _col(text)
    return F.when(c.rlike(_PICKUP_FORMAT), c.try_cast("timestamp_ntz"))


def parse_distance_km(text: Column | str) -> Column:
    """Whole text (case and all spaces ignored) as a non-negative number with optional 'km'.

    The text is referenced once: one anchored extract ('' when the text does not
    match) and a cast, which gives NULL for ''. Filters on the result are pushed
    below the projection and copied, so a single reference keeps them cheap.
    """
    return F.regexp_extract(_squeezed(text), _DISTANCE, 1).try_cast("decimal(10,3)")


def parse_duration_min(text: Column | str) -> Column:
    """Whole text (case and all spaces ignored) as whole minutes with optional 'minutes', 'minute' or 'mins'."""
    return F.regexp_extract(_squeezed(text), _DURATION, 1).try_cast("int")


def clean_cancellation(text: Column | str) -> Column:
    """NULL for missing forms, otherwise the text unchanged."""
    return F.when(~is_missing(text), _col(text))
