"""Line-first quality rules: clean each document line by line, then judge what is left.

Only built-in column functions are used, so a document never leaves the JVM and no rows
are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import table_path

WHITE_SPACE = "\t\n\v\f\r"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

# Phrases of site furniture. Each lacks its first letter, which may be a capital.
BOILERPLATE = (
    "ll rights reserved", "rivacy policy", "erms of use", "erms of service", "ookie policy",
    "e use cookies", "nable JavaScript", "lick here", "kip to content", "orem ipsum",
)
# A line is site furniture if such phrases make up a third of it; text may well mention one.
FURNITURE_PART = 3
# Marks that part the entries of a menu or a breadcrumb trail.
MENU_MARKS = "[|»›•·]"

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
MAX_LOST_SHARE = 0.5
ANY_MARK = "[#*$%&|<>!?»›•·]+"
# One mark in so many characters makes a line noise, or a menu.
MARKED_CHARS, MENU_CHARS = 20, 40


def words_of(text: Column) -> Column:
    """Words between ASCII white space; none for null."""
    spaced = reduce(lambda value, mark: F.replace(value, F.lit(mark), F.lit(" ")), WHITE_SPACE, F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(spaced, " "), "")


def has_boilerplate(text: Column) -> Column:
    """A stock phrase of site furniture occurs."""
    return reduce(or_, [text.contains(phrase) for phrase in BOILERPLATE])


def is_boilerplate(line: Column) -> Column:
    """Stock phrases of site furniture make up a third of the line."""
    found = reduce(add, [F.when(line.contains(phrase), len(phrase) + 1).otherwise(0) for phrase in BOILERPLATE])
    return (found > 0) & (found * FURNITURE_PART >= F.length(F.trim(line)))


def line_fails(line: Column) -> Column:
    """Punctuation, navigation and boilerplate rules for one line that holds a word.

    Punctuation: two symbols or doubled marks at least, and one in 20 characters. Navigation:
    two menu marks at least, and one in 40 characters. Boilerplate: stock phrases make up a third.
    """
    marks = F.regexp_count(line, F.lit(SYMBOLS + "|[!?]{2}"))
    menu = F.regexp_count(line, F.lit(MENU_MARKS))
    return (
        ((marks > 1) & (marks * MARKED_CHARS > F.length(line)))
        | ((menu > 1) & (menu * MENU_CHARS > F.length(line)))
        | is_boilerplate(line)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Use a value many times but compute it once, wherever the optimiser moves the expression."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words inside 8-word windows that occur twice or more, the first included."""

    def pairs(hashes: Column, gap: int) -> Column:
        """Each hash joined with the one `gap` places on; three steps make windows of 8."""
        joined = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + gap)))
        return F.slice(joined, F.lit(1), F.greatest(F.size(hashes) - gap, F.lit(0)))

    def covered(ranked: Column) -> Column:
        """Words covered by windows that have a twin beside them in the sorted list."""

        def twin(entry: Column, i: Column) -> Column:
            same = (F.get(ranked, i - 1)["h"] == entry["h"]) | (F.get(ranked, i + 1)["h"] == entry["h"])
            return F.coalesce(same, F.lit(False))

        def add(total: Column, place: Column) -> Column:
            return F.struct((total["n"] + F.least(F.lit(WINDOW), place - total["last"])).alias("n"), place.alias("last"))

        places = F.array_sort(F.transform(F.filter(ranked, twin), lambda entry: entry["i"]))
        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), add, lambda total: total["n"])

    def count(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(ranked, covered))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _let(hashes, lambda one: _let(pairs(one, 1), lambda two: _let(pairs(two, 2), lambda four: _let(pairs(four, 4), count))))


def judge(documents: DataFrame, text: str = "text") -> DataFrame:
    """Documents with their measures, the cleaned text and a verdict.

    Added columns (an input column of the same name is replaced):

    - ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines
      equal to an earlier one), ``n_repeat_words`` (words in 8-word windows that occur more
      than once);
    - ``clean_text``: the lines that pass every rule, null for a null text;
    - ``base_failed``: fewer than 20 words, or over 30% of them repeated;
    - ``kept``: not ``base_failed``, and the line rules removed at most half of the characters.

    Every row is judged by itself: repeated rows, null ids and ties change nothing. A null or
    empty text has no words and is rejected. Other columns pass through.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    wordy = F.filter(F.split(value, "\n"), lambda x: x.rlike(NOT_SPACE))
    lost = F.length(F.array_join(F.col("_lines"), "")) - F.length(F.array_join(F.col("_good"), ""))
    return (
        documents.withColumns({
            "_words": words_of(F.col(text)), "_lines": wordy,
            "_marks": F.array_join(F.regexp_extract_all(value, F.lit(ANY_MARK), F.lit(0)), ""),
        })
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count("_marks", F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
            # Most texts hold nothing that any rule could object to; their lines need no look.
            "_good": F.when(
                (F.length("_marks") > 1) | has_boilerplate(value), F.filter("_lines", lambda x: ~line_fails(x))
            ).otherwise(F.col("_lines")),
        })
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (lost <= MAX_LOST_SHARE * F.length(F.array_join("_lines", ""))))
        .withColumn("clean_text", F.when(F.col(text).isNotNull(), F.array_join("_good", "\n")))
        .drop("_words", "_lines", "_marks", "_good")
    )


def keep_good(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with failed lines taken out of their text; same columns."""
    columns = [F.col("clean_text").alias(c) if c == text else F.col(c) for c in documents.columns]
    return judge(documents, text).where("kept").select(*columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    documents = spark.read.parquet(table_path(root, "documents"))
    return judge(documents.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
