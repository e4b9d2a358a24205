"""Text hygiene as native Column expressions (no Python in the data path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# the en quad to hair space range, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# Unicode control characters (general category Cc): U+0000-U+001F and U+007F-U+009F.
CONTROL_CHARACTERS = "".join(chr(c) for c in list(range(0x00, 0x20)) + list(range(0x7F, 0xA0)))
# Runs of letters, or runs of anything else, for word-start casing.
_RUNS = r"(\p{L}+|\P{L}+)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (plain ``trim`` only
    removes spaces). A native trim with an explicit character set, not a regex."""
    return F.trim(_c(col), F.lit(WHITE_SPACE))


_HAS_CONTROL = "[\\x00-\\x1F\\x7F-\\x9F]"


def strip_control(col: Column | str) -> Column:
    """Delete every control character anywhere in the value.

    A character-class search finds the few values that hold one, and only
    those are rewritten (``translate`` deletes characters with no replacement);
    long clean notes are scanned once and returned as they are."""
    c = _c(col)
    return F.when(c.rlike(_HAS_CONTROL), F.translate(c, CONTROL_CHARACTERS, "")).otherwise(c)


def stage_text(col: Column | str) -> Column:
    """Trim, then delete control characters; a space behind a control character stays."""
    return strip_control(trim_ws(col))


def clean_then_trim(col: Column | str) -> Column:
    """Delete control characters, then trim."""
    return trim_ws(strip_control(col))


# A private-use character marking word starts inserted for ``initcap``.
_WORD_MARK = "\ue000"


def _proper_case_runs(col: Column) -> Column:
    """Word-start casing by splitting into letter and non-letter runs."""
    runs = F.regexp_extract_all(col, F.lit(_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.array_join(cased, "")


def proper_case(col: Column | str) -> Column:
    """Lower-case every letter except one at the start or after any non-letter.

    ``initcap`` only starts words after a space, so ``o'BRIEN`` would give
    ``O'brien``. A marker and a space are put after every non-letter, the
    result is ``initcap``-ed, and the markers are removed again: three native
    string operations instead of a per-row array transform. Text that already
    holds the marker takes the slower run-splitting path, so results are exact.
    """
    col = _c(col)
    spaced = F.regexp_replace(F.lower(col), r"(\P{L})", "$1" + _WORD_MARK + " ")
    fast = F.replace(F.initcap(spaced), F.lit(_WORD_MARK + " "), F.lit(""))
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        # Lower-casing a dotted capital I adds a combining dot, which would start a new word.
        .when(col.contains(_WORD_MARK) | col.contains("İ"), _proper_case_runs(col))
        .otherwise(fast)
    )


def staff_name(col: Column | str, unknown: str = "Unknown") -> Column:
    """Staff key: proper-cased, trimmed, control characters deleted; null becomes ``unknown``."""
    c = _c(col)
    return F.coalesce(stage_text(proper_case(c)), F.lit(unknown))


def fold_key(col: Column | str) -> Column:
    """Comparison key that ignores case and trailing spaces."""
    return F.lower(F.regexp_replace(_c(col), " +$", ""))


def fold_ws_key(col: Column | str) -> Column:
    """Comparison key that ignores case and leading or trailing white space."""
    return F.lower(trim_ws(col))


def is_blank(col: Column | str) -> Column:
    """True for null or for a value that is empty after trimming."""
    c = _c(col)
    return c.isNull() | (trim_ws(c) == F.lit(""))
