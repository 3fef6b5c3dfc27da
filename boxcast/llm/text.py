"""What counts as a word: a run of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WORD_GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def n_words(text: Column) -> Column:
    """Number of words of ``text`` as long; 0 for null."""
    return F.size(words(text)).cast("long")


def words_outside(of: Column, ranges: Column) -> Column:
    """The words outside all ranges: structs of start and end (exclusive), in order and apart from each other."""
    starts = F.concat(F.array(F.lit(0)), ranges["end"])
    ends = F.concat(ranges["start"], F.array(F.size(of)))
    return F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice(of, start + 1, end - start)))
