"""Quality rules: a threshold table compiled into one Spark projection.

Every rule bounds one measure of a text (its length, the share of symbols,
stop words, repeated words or repeated lines). The table is compiled into
column expressions over the text alone, so the rules run inside the scan,
without a shuffle or a user function.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxcast.llm.text import WHITE_SPACE, words
from boxcast.sources.tables import load

# Frequent function words by language code.
STOP_WORDS = {
    "en": "the of and to in a is that it for on was be with as by this are or from at not have which",
    "fr": "de la le et les des en un une du que est pour qui dans par sur au plus pas",
    "de": "der die und das den von zu mit sich auf für ist im dem nicht ein eine als auch es",
    "es": "de la que el en y a los se del las un por con para su al lo como más",
}


@dataclass(frozen=True)
class Rule:
    """A text passes while ``low <= measure <= high``."""

    name: str
    measure: str
    low: float = 0.0
    high: float = float("inf")


BASE_RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_words", "repeat_word_ratio", high=0.5),
)

RULES = (
    Rule("word_length", "mean_word_chars", low=2, high=15),
    Rule("symbols", "symbol_word_ratio", high=0.1),
    Rule("stop_words", "stop_word_ratio", low=0.02),
    Rule("repeated_lines", "dup_line_ratio", high=0.5),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(ws: Column) -> Column:
    """Words inside a window of three that occurs at least twice in the text."""
    n_windows = F.size(ws) - 2
    windows = F.transform(
        F.sequence(F.lit(0), n_windows - 1), lambda i: F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2))
    )

    def covered(starts: Column) -> Column:
        added = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
        return F.aggregate(added, F.lit(0), lambda total, x: total + x)

    def repeated_starts(pairs: Column) -> Column:
        same = lambda p, i: F.coalesce(p["hash"] == F.get(pairs, i)["hash"], F.lit(False))
        return F.filter(pairs, lambda p, i: same(p, i + 1) | same(p, i - 1))

    def from_hashes(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        starts = F.sort_array(F.transform(_let(pairs, repeated_starts), lambda p: p["start"]))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(starts, covered))

    return F.when(n_windows < 2, 0).otherwise(_let(windows, from_hashes))


def measures(text: Column, language: Column, stop_words: dict[str, str] = STOP_WORDS) -> Column:
    """The counts that rules are built on, as one struct of longs; null text has none of anything.

    Stop words of all listed languages count, as texts mix them; for a text
    whose language isn't listed their number is null.
    """
    text = F.coalesce(text, F.lit(""))
    listed = sorted({word for line in stop_words.values() for word in line.split()})
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(ws: Column, ls: Column) -> Column:
        found = {
            "n_words": F.size(ws),
            "word_chars": F.length(F.translate(text, WHITE_SPACE, "")),
            "n_symbols": F.length(text) - F.length(F.translate(text, "#*$%&|<>", "")),
            "n_lines": F.size(ls),
            "n_dup_lines": F.size(ls) - F.size(F.array_distinct(ls)),
            "n_repeat_words": _repeat_words(ws),
            "n_stop_words": F.when(language.isin(list(stop_words)), F.size(F.filter(ws, lambda w: F.lower(w).isin(listed)))),
        }
        return F.struct(*[count.cast("long").alias(name) for name, count in found.items()])

    return _let(words(text), lambda ws: _let(lines, lambda ls: counts(ws, ls)))


def _ratio(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda m: F.when(m[whole] > 0, m[part] / m[whole]).otherwise(F.lit(0.0))


MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda m: m["n_words"],
    "mean_word_chars": _ratio("word_chars", "n_words"),
    "symbol_word_ratio": _ratio("n_symbols", "n_words"),
    "stop_word_ratio": _ratio("n_stop_words", "n_words"),
    "repeat_word_ratio": _ratio("n_repeat_words", "n_words"),
    "dup_line_ratio": _ratio("n_dup_lines", "n_lines"),
}


def failed_rules(counts: Column, rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a text with these counts breaks."""
    broken = [F.when(~MEASURES[r.measure](counts).between(r.low, r.high), F.lit(r.name)) for r in rules]
    return F.array_compact(F.array(*broken))


def _verdict(documents: DataFrame, rules: tuple[Rule, ...], text: str, language: str, stop_words: dict[str, str]) -> Column:
    judged = lambda m: F.struct(
        *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (F.size(failed_rules(m, BASE_RULES)) > 0).alias("base_failed"),
        F.concat(failed_rules(m, BASE_RULES), failed_rules(m, rules)).alias("failed"),
    )
    spoken = F.col(language) if language in documents.columns else F.lit(None).cast("string")
    return _let(measures(F.col(text), spoken, stop_words), judged)


def judge(
    documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", language: str = "lang", stop_words: dict[str, str] = STOP_WORDS
) -> DataFrame:
    """``documents`` with struct column ``quality``: the counts, ``base_failed``, ``failed`` and ``kept``.

    A text that breaks a base rule (under 50 words, or over half of its words
    in repeated three-word windows) is never kept; others are judged by
    ``rules``. The stop word rule is left out where ``stop_words`` has no list
    for the text's language, or the language is unknown. A null or empty text
    has no words and fails. Each row is judged alone, so repeated rows get the
    same verdict and an empty table stays empty. A column that is called
    ``quality`` already is replaced.
    """
    return documents.withColumn("quality", _verdict(documents, rules, text, language, stop_words)).withColumn(
        "quality", F.col("quality").withField("kept", F.size("quality.failed") == 0)
    )


def keep_good(
    documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", language: str = "lang", stop_words: dict[str, str] = STOP_WORDS
) -> DataFrame:
    """The documents that pass every rule (see ``judge``), all columns unchanged."""
    return documents.filter(F.size(_verdict(documents, rules, text, language, stop_words)["failed"]) == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    documents = load(spark, folder, "documents").select("doc_id", "text", "lang")
    return judge(documents).select("doc_id", "quality.*")
