"""Display labels, names and calendar parts.

Code-to-label maps are parameters with these defaults; a code not in a map
(or NULL) gets a NULL label. Matching is exact and case-sensitive.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Position codes of player profiles and their display labels.
POSITION_LABELS: Mapping[str, str] = {
    "C": "Center",
    "D": "Defenseman",
    "G": "Goalie",
    "LW": "Left Wing",
    "RW": "Right Wing",
}

# Game type codes and their display labels.
GAME_TYPE_LABELS: Mapping[str, str] = {
    "R": "Regular Season",
    "P": "PlayOffs",
    "A": "All-Star",
}

# Win type codes (third word of an outcome) and their display labels.
WIN_TYPE_LABELS: Mapping[str, str] = {
    "REG": "Regular Time",
    "OT": "OverTime",
}

# Characters after which a new word starts for title case: whitespace,
# hyphen and period. An apostrophe does not start a word (O'brien).
WORD_BREAK_CLASS = r"\s.\-"


def label(c: Column, mapping: Mapping[str, str]) -> Column:
    """Map codes to labels with a ``CASE WHEN`` chain; unknown codes give NULL."""
    expr = None
    for code, text in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(text)) if expr is None else expr.when(c == F.lit(code), F.lit(text))
    return expr.otherwise(F.lit(None).cast("string"))


def position_label(c: Column, mapping: Mapping[str, str] = POSITION_LABELS) -> Column:
    return label(c, mapping)


def game_type_label(c: Column, mapping: Mapping[str, str] = GAME_TYPE_LABELS) -> Column:
    return label(c, mapping)


def win_type_label(c: Column, mapping: Mapping[str, str] = WIN_TYPE_LABELS) -> Column:
    return label(c, mapping)


def title_case(c: Column, breaks: str = WORD_BREAK_CLASS) -> Column:
    """Upper-case the first character of every word and lower-case the rest.

    The text is cut into maximal runs of word characters and single break
    characters; each run is a word, so every run is capitalised and break
    characters pass through. Spaces and punctuation are kept as they are.
    """
    pieces = F.regexp_extract_all(c, F.lit(f"[^{breaks}]+|[{breaks}]"), F.lit(0))
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def full_name(first: Column, last: Column) -> Column:
    """Title-cased first and last name joined by one space; NULL if either is NULL."""
    return F.concat(title_case(first), F.lit(" "), title_case(last))


def weekday_name(ts: Column) -> Column:
    """Full English weekday name of a timestamp, Sunday to Saturday."""
    return F.date_format(ts, "EEEE")


def season_label(start: Column, last_start: Column | None = None) -> Column:
    """``2018`` -> ``2018-2019``; with ``last_start`` a span ``from-(last+1)``."""
    end = (last_start if last_start is not None else start) + F.lit(1)
    return F.concat(start.cast("string"), F.lit("-"), end.cast("string"))
