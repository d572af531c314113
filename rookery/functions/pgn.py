"""Extract tags, moves and clock times from Portable Game Notation (PGN).

The regexes run in linear time and constant stack space on any input, regardless of comment length.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG_LINE = r"\[(?<![^\n]\[)[^\n]*+"
# A comment runs to its closing brace or the end of the text. A brace on a tag line does not close it.
_COMMENT = rf"\{{(?:[^}}\n]++|\n(?:{_TAG_LINE})?+)*+\}}?+"
_ANY_TOKEN = r"[^\s{]++"

# A move in standard algebraic notation.
_MOVE = r"(?:[KQRBN]?+[a-h]??[1-8]??x?+[a-h][1-8](?:=[QRBN])?+|O-O(?:-O)?+)[+#]?+"
# A complete token: an optional move number, the move (group 1) and optional annotation marks.
_MOVE_TOKEN = rf"(?:\d++\.++\s*+)?+({_MOVE})[!?]*+(?![^\s{{])"
# A clock comment, with its time as group 2.
_CLOCK = r"\{\[%clk (\d++:\d\d:\d\d(?:\.\d++)?+)\]\}"

# Matches any text before the next move, the move itself and an optional clock comment.
_PLY = (
    rf"\s*+(?>(?:{_TAG_LINE}\s*+)++|(?:{_COMMENT}|{_ANY_TOKEN})\s*+)*?"
    rf"{_MOVE_TOKEN}\s*+(?:{_TAG_LINE}\s*+)*+(?:{_CLOCK})?+"
)


def extract_tag(pgn: Column, name: str) -> Column:
    """Return the unescaped value of the first complete ``[name "value"]`` line; null if there is none."""
    tag_prefix = rf"\[{re.escape(name)} "
    line_pattern = rf'{tag_prefix}(?<![^\n]{tag_prefix})("[^\n]*)"\](?:\r?\n|\z)'
    # Capture the opening quote too, to distinguish an empty value from a missing tag.
    value = F.substr(
        F.nullif(F.regexp_extract(pgn, line_pattern, 1), F.lit("")), F.lit(2)
    )
    return F.regexp_replace(value, r'\\(["\\])', "$1")


def moves(pgn: Column) -> Column:
    """Extract both players' moves in order, without move numbers, comments or annotation marks."""
    return F.regexp_extract_all(pgn, F.lit(rf"\G{_PLY}"), 1)


def extract_first_moves(pgn: Column, count: int) -> Column:
    """Extract the first ``count`` elements of ``moves``, wherever they appear in the text."""
    return moves(F.regexp_extract(pgn, rf"\A(?>{_PLY}){{0,{count}}}+", 0))


def has_clocks(pgn: Column) -> Column:
    """Check cheaply for clock comments. May give false positives, but never false negatives."""
    return pgn.contains("{[%clk ")


def clocks(pgn: Column) -> Column:
    """Extract the ``H:MM:SS`` clock time right after each of ``moves``, or an empty string if there is none.

    Most records have no clock comments; these skip parsing and return an empty array.
    """
    return F.when(
        has_clocks(pgn), F.regexp_extract_all(pgn, F.lit(rf"\G{_PLY}"), 2)
    ).otherwise(F.array())


def clock_seconds(clock: Column) -> Column:
    """Convert an element of ``clocks`` to seconds; null for a move without a clock time."""
    hours = F.substring_index(clock, ":", 1).try_cast("double")
    minutes = F.substring(F.substring_index(clock, ":", -2), 1, 2).try_cast("int")
    seconds = F.substring_index(clock, ":", -1).try_cast("double")
    return F.when(clock != "", hours * 3600 + minutes * 60 + seconds)
