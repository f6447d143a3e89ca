"""Spelling variants: words one edit apart, found by permuterm rotations.

A word with an end mark is rotated to every start.  Rotations that agree in all
but their last letter belong to words that differ in just that letter, wherever
it stands in the word; a rotation that lacks the last letter belongs to the
word without it.  Grouping rotations by what comes before the last letter thus
finds every replaced, inserted or deleted letter with equality joins alone, and
no group is larger than the alphabet.

A rare variant then points to its most frequent neighbour, and following these
pointers gives the spelling that a whole family of variants goes back to.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicebay.llm.storage import stored

END = "\0"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Runs of Latin letters, accented ones included.
LETTERS = r"[A-Za-zÀ-ÿ]+"


def words_in(text: Column) -> Column:
    """All words of a text in order, with A-Z in lower case; none for null."""
    ascii_only = lambda word: F.octet_length(word) == F.char_length(word)
    lower = lambda word: F.when(ascii_only(word), F.lower(word)).otherwise(
        F.translate(word, CAPITALS, CAPITALS.lower()))
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LETTERS), F.lit(0)), lower)


def vocabulary(words: DataFrame, *, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Distinct words with their number of occurrences ``n``.

    ``words`` has one row per occurrence in column ``word``; nulls don't count.
    """
    return (words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def neighbours(words: DataFrame) -> DataFrame:
    """Every word's neighbours: word, near, near_n, one row for each ordered pair.

    ``words`` holds each word once, with its count ``n``.
    """
    length = F.char_length("word")
    start = F.explode(F.sequence(F.lit(0), length)).alias("start")
    rotated = words.select("word", "n", start).select(
        "word", "n", "start", F.concat(F.expr("substring(word, start + 1)"), F.lit(END),
                                       F.expr("substring(word, 1, start)")).alias("rotation"))
    # Of a doubled letter, only the first counts as left out: either gives the same word.
    first = F.expr("start = 1 or substring(word, start, 1) != substring(word, start - 1, 1)")
    whole = F.struct("word", "n", F.lit(True).alias("whole"), F.lit(True).alias("first"))
    cut = F.struct("word", "n", F.lit(False).alias("whole"), first.alias("first"))
    before_last = F.expr("left(rotation, char_length(rotation) - 1)")
    entries = F.when(F.col("start") == 0, F.array(F.struct(F.col("rotation").alias("prefix"), whole.alias("entry")))) \
        .otherwise(F.array(F.struct(F.col("rotation").alias("prefix"), whole.alias("entry")),
                           F.struct(before_last.alias("prefix"), cut.alias("entry"))))
    groups = (rotated.select(F.inline(entries)).groupBy("prefix").agg(F.collect_list("entry").alias("entries"))
              .where(F.size("entries") > 1))
    pairs = groups.select("entries", F.explode("entries").alias("one")).select("one", F.explode("entries").alias("other"))
    replaced = ~F.col("one.whole") & ~F.col("other.whole") & (F.col("one.word") != F.col("other.word"))
    left_out = (F.col("one.whole") != F.col("other.whole")) & F.col("one.first") & F.col("other.first")
    return pairs.where(replaced | left_out).select(
        F.col("one.word").alias("word"), F.col("other.word").alias("near"), F.col("other.n").alias("near_n"))


def _roots(forms: DataFrame, longest: int) -> DataFrame:
    """Last word of each chain of forms; a step doubles how far each word has followed."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root")), "roots")
    return roots


def spelling_forms(words: DataFrame, *, times: int = 2) -> DataFrame:
    """Each word's usual spelling: word, form, root, n, n_near, form_n.

    ``words`` holds each word once, with its count ``n``.  ``form`` is the most
    frequent neighbour (of equal ones the first by code points) if it occurs at
    least ``times`` (2 or more) times as often as the word; ``root`` is where
    following forms ends, the word itself if it has no form.  An empty table
    gives no rows.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("near")))
    near = neighbours(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.order") >= times * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.order")).alias("form_n")), "forms")
    # Counts grow by the factor ``times`` with each step, which bounds a chain's length.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = _roots(found.where("form is not null"), math.floor(math.log(most, times)) + 1)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
