"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

Everything is a built-in column expression, so the filter runs inside the JVM, keeps each
text on the executor that read it and needs no shuffle.

Defined cases: a missing or empty text has no words, so every count is 0 and it fails.
Repeated rows are judged alike.  The row travels as one struct, so input columns named
like a measure do no harm.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.llm.corpus import read_corpus, whole_text, words_of

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec ce dans du elle est et il la le les par pas pour que qui sur un une "
    "al con de del el en es las los no para por se su y"
).split()

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Threshold:
    """Holds for a text if ``least <= measure <= most``; ``None`` leaves that side open."""

    measure: Column
    least: float | None = None
    most: float | None = None

    def holds(self) -> Column:
        sides = [F.lit(True)]
        if self.least is not None:
            sides.append(self.measure >= self.least)
        if self.most is not None:
            sides.append(self.measure <= self.most)
        return reduce(Column.__and__, sides)


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def default_thresholds() -> list[Threshold]:
    """Length, symbol, stop-word and line ratios of sound prose."""
    return [
        Threshold(_share("word_chars", "n_words"), least=2.0, most=15.0),
        Threshold(_share("n_symbols", "n_words"), most=0.1),
        Threshold(_share("n_stop_words", "n_words"), least=0.01),
        Threshold(_share("n_dup_lines", "n_lines"), most=0.5),
    ]


def measure(rows: DataFrame, text: Column) -> DataFrame:
    """The columns ``row`` (the input row as a struct) and the counts of its text.

    ``n_repeat_words`` counts the words inside 3-word windows that occur at least twice.
    Windows are compared by a 64-bit hash.  Only texts that repeat a window sort theirs,
    which puts equal ones side by side.
    """
    words = rows.select(F.struct("*").alias("row"), text.alias("text")).withColumn("words", words_of(F.col("text")))
    last = F.size("words") - 3
    counted = words.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.when(
            last >= 1,
            F.transform(
                F.sequence(F.lit(0), last),
                lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
            ),
        ).alias("hashes"),
    )
    windows = counted.withColumn(
        "windows",
        F.when(
            F.size(F.array_distinct("hashes")) < F.size("hashes"),
            F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
        ),
    )
    pairs = windows.withColumn(
        "pairs",
        F.filter(
            F.transform("windows", lambda w, i: F.struct(w.alias("one"), F.get("windows", i + 1).alias("next"))),
            lambda pair: pair["one"]["hash"] == pair["next"]["hash"],
        ),
    )
    repeated = pairs.withColumn(
        "starts",
        F.sort_array(F.array_distinct(F.concat(F.col("pairs.one.at"), F.col("pairs.next.at")))),
    )
    covered = F.aggregate(
        F.transform("starts", lambda at, i: F.least(F.coalesce(F.get("starts", i + 1) - at, F.lit(3)), F.lit(3))),
        F.lit(0),
        lambda total, n: total + n,
    )
    return repeated.select(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_stop_words",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def judge(rows: DataFrame, text: Column, thresholds: list[Threshold] | None = None) -> DataFrame:
    """:func:`measure` with the verdicts ``base_failed`` (too short or too repetitive) and ``kept``."""
    rules = default_thresholds() if thresholds is None else thresholds
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    sound = reduce(Column.__and__, [rule.holds() for rule in rules], F.lit(True))
    return (
        measure(rows, text).withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & sound)
    )


def keep_sound(docs: DataFrame, thresholds: list[Threshold] | None = None) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with their own columns.

    Query listeners see how many were judged and kept.  Observing also holds the filter
    behind the measures; merged into it, they would be worked out anew for each word.
    """
    judged = judge(docs, whole_text(), thresholds).select("row", "kept")
    counted = judged.observe("quality rules", F.count("*").alias("judged"), F.count_if("kept").alias("kept"))
    return counted.where("kept").select("row.*")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return judge(docs, whole_text()).select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_stop_words",
        "n_lines",
    )
