"""Line-first quality rules: clean a document line by line, then judge what is left.

Every line is tested for navigation, boilerplate and broken punctuation. Lines
that fail are removed; a document that loses too much of its text that way is
rejected. Word counts and repetition are checked on the whole text first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.tables import SPACE, WORD, let, read_documents

#: What licence notices, legal footers and site furniture start with (lower case).
BOILERPLATE = (r"^\W*(all rights reserved|licensed under|released under|this work is licensed|copyright|©|\(c\) \d"
               r"|terms of (use|service)|privacy policy|cookie (policy|settings)|we use cookies|this site uses cookies"
               r"|(please )?enable javascript|click here|read more|share (this|on)|follow us|sign (in|up)|log ?in"
               r"|subscribe|back to top|skip to)")
SEPARATORS = r"[|»›•·>]"
#: Runs of symbols, or exclamation marks in a row: marks of text that was never prose.
BROKEN_MARKS = r"[#*$%&<>]{2,}|!{2,}"
ENDING = r"[.!?…:;,\"'”’»)\]。！？]\s*$"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_SHARE = 0.3


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def line_fails(line: Column) -> Column:
    """Whether a line is navigation, boilerplate or has broken punctuation.

    Navigation: a separator sign for at least every fourth word. Boilerplate:
    under 25 words that start like a notice. Punctuation: broken marks at every
    third word or more, no letter at all, or under four words without an end.
    """
    def judge(counts: Column) -> Column:
        words, separators = counts["words"], counts["separators"]
        navigation = (separators >= 2) & (separators * 4 >= words)
        boilerplate = (words < 25) & F.lower(line).rlike(BOILERPLATE)
        punctuation = ((F.regexp_count(line, F.lit(BROKEN_MARKS)) * 3 >= words) | ~line.rlike(r"\p{L}")
                       | ((words < 4) & ~line.rlike(ENDING)))
        return (words > 0) & (navigation | boilerplate | punctuation)

    return let(F.struct(F.regexp_count(line, F.lit(WORD)).alias("words"), F.regexp_count(line, F.lit(SEPARATORS)).alias("separators")), judge)


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in ``words``.

    Windows are compared by 64-bit hash and sorted by it, so equal ones become
    neighbours; each then covers the words up to the next repeated window.
    """
    def windows(words: Column) -> Column:
        keys = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
        return F.slice(keys, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def repeated_starts(placed: Column) -> Column:
        same = F.filter(placed, lambda p, i: (F.get(placed, i + 1)["k"] == p["k"]).eqNullSafe(True)
                        | ((i > 0) & (F.get(placed, F.greatest(i - 1, F.lit(0)))["k"] == p["k"])))
        return F.sort_array(F.transform(same, lambda p: p["i"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3)))),
                           F.lit(0), lambda total, n: total + n)

    def count(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), let(let(placed, repeated_starts), covered)).otherwise(0)

    return let(let(words, windows), count)


def clean_lines(docs: DataFrame, max_lost_share: float = MAX_LOST_SHARE) -> DataFrame:
    """``docs`` with word statistics, clean_text and the verdict columns base_failed and kept.

    A null or empty text has zero words and fails. Text of any length is judged
    whole; equal rows get equal verdicts. Columns of the added names that
    ``docs`` already has are replaced. No row moves between tasks.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda l: l.rlike(WORD))
    counted = (docs
               .withColumn("_words", F.filter(F.split(text, SPACE), lambda w: w != ""))
               .withColumn("_lines", lines)
               .withColumn("clean_text", F.array_join(F.filter(F.split(text, "\n"), lambda l: ~line_fails(l)), "\n"))
               .withColumn("n_words", F.size("_words").cast("long"))
               .withColumn("word_chars", F.char_length(_without(text, " \t\n\x0b\f\r")).cast("long"))
               .withColumn("n_symbols", F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"))
               .withColumn("n_dup_lines", let(F.col("_lines"), lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("long"))
               .withColumn("n_repeat_words", repeated_words(F.col("_words")).cast("long")))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    enough = F.char_length("clean_text") >= (1 - max_lost_share) * F.char_length(text)
    return (counted.withColumn("base_failed", base).withColumn("kept", ~F.col("base_failed") & enough)
            .drop("_words", "_lines"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics and the line-first verdict of every document."""
    judged = clean_lines(read_documents(spark, root).select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
