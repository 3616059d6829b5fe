"""Line-first text cleaning: judge every line, drop the bad ones, then the document.

Everything is a column expression over whole texts, so a document is cleaned
where it is read, without a shuffle.  Words are runs of characters other than
ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line fails if symbols or exclamation marks make up more than this share of it.
MAX_SYMBOL_SHARE = 0.08
# A line with this many separators is a menu or a table row.
MENU_SEPARATORS = 3
# A document that loses more than this share of its characters is rejected.
MAX_LOST_SHARE = 0.5
# Phrases of site furniture; a line that holds one is not content.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "cookie settings",
    "enable javascript", "forgot password", "lorem ipsum", "privacy policy",
    "skip to content", "subscribe to our newsletter", "terms of service", "terms of use",
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _left(text: Column, dropped: str) -> Column:
    """The number of characters of ``text`` outside the pattern ``dropped``."""
    return F.length(F.regexp_replace(text, dropped, ""))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Apply ``use`` to a value that is computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs more than once.

    Window hashes are sorted with their positions, so equal windows meet; a
    word that several repeated windows cover counts once.
    """
    return _once(words, lambda w: _once(F.sort_array(_windows(w)), lambda ordered: _once(
        F.sort_array(_repeated(ordered)), _covered)))


def _windows(words: Column) -> Column:
    every = F.transform(words, lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))
    return F.slice(every, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))


def _repeated(ordered: Column) -> Column:
    same = F.filter(ordered, lambda x, i: (x["hash"] == F.get(ordered, i - 1)["hash"])
                    | (x["hash"] == F.get(ordered, i + 1)["hash"]))
    return F.transform(same, lambda x: x["at"])


def _covered(places: Column) -> Column:
    new = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
    return F.aggregate(new, F.lit(0), lambda a, b: a + b)


def good_line(line: Column) -> Column:
    """Whether a line is content: no symbol litter, no menu, no site furniture.

    Blank lines pass.  A line without any sentence punctuation passes if it
    has more than three words: the end of a cut-off text is still text.
    """
    litter = _left(line, r"[^#*$%&|<>!{}]+") > MAX_SYMBOL_SHARE * F.length(line)
    menu = line.rlike(r"^(?:[^|»›•]*[|»›•]){%d}" % MENU_SEPARATORS)
    word = r"[^\s.,;:!?…\"']++"  # never cut short, so that a long one is read only once
    stub = line.rlike(rf"^\s*+{word}(?:\s++{word}){{0,2}}+\s*+$")
    furniture = line.rlike("(?i)" + "|".join(BOILERPLATE))
    return ~(litter | menu | stub | furniture)


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Clean every text line by line and judge what remains.

    Returns, for each row of ``docs``, the id, the cleaned text ``clean_text``
    (failed lines removed, all others unchanged and in order), the counts
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` of the text as it was, ``base_failed`` (too short or
    too repetitive) and ``kept``.  A document is kept if it does not fail the
    base rules and its removed lines hold at most ``MAX_LOST_SHARE`` of its
    characters.  A null or empty text has zero counts and is not kept.  Other
    columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.col(id_col).alias("id"), text.alias("text"), _words(text).alias("words"),
                        F.split(text, "\n").alias("lines"))
    counted = split.select(
        "id", "text", "lines",
        F.size("words").cast("long").alias("n_words"),
        _left(F.col("text"), r"[\x20\x09-\x0D]+").cast("long").alias("word_chars"),
        _left(F.col("text"), f"[^{SYMBOLS}]+").cast("long").alias("n_symbols"),
        F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("written"),
        F.filter("lines", good_line).alias("good"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    judged = counted.select(
        "id", F.array_join("good", "\n").alias("clean_text"), F.length("text").alias("chars"),
        "n_words", "word_chars", "n_symbols",
        (F.size("written") - F.size(F.array_distinct("written"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", failed.alias("base_failed"))
    kept = ~F.col("base_failed") & (F.length("clean_text") >= (1 - MAX_LOST_SHARE) * F.col("chars"))
    return judged.select(F.col("id").alias(id_col), "clean_text", "n_words", "word_chars",
                         "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         kept.alias("kept"))
