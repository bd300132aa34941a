"""Rule-based quality measures, and removal of lines that too many documents of one host share.

Navigation, licence notes and other boilerplate repeat over the pages of a host, while
prose does not.  Lines are put in lower case, stripped and hashed, each host counts in how
many different texts a line stands, and lines above the limits are taken out of the texts.  A
document of which too little is left goes.  Everything is built-in column expressions, and lines
are counted by their hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillflow.llm.tables import forget, stored

BREAK = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
NOT_SYMBOL = "[^#*$%&|<>]+"
WINDOW = 5                  # words

MIN_WORDS = 10
MOST_REPEATED = 20          # per cent of the words
LINE_TEXTS = 10             # a line in so few texts of a host is never boilerplate
LINE_SHARE = 0.005          # of the host's texts
LEAST_LEFT = 0.5            # of the characters in a document's lines
MEASURES = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "boilerplate"]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that the text holds twice or more."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k)["hash"] == x["hash"], F.lit(False))
        return F.transform(F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["at"])

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda x, at: F.struct(x.alias("hash"), at.alias("at")))
        found = _let(F.sort_array(_let(F.sort_array(placed), repeats)), covered)
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), found).otherwise(0)

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda at: F.xxhash64(*(hashes[at + i] for i in range(WINDOW))))
    rolled = _let(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return F.when(F.size(words) > WINDOW, _let(rolled, count)).otherwise(0).cast("long")


def _word_measures(text: Column) -> Column:
    def measures(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        _repeated_words(words).alias("n_repeat_words"))
    return _let(F.filter(F.split(text, BREAK), lambda w: w != ""), measures)


def _plain_line(line: Column) -> Column:
    return F.trim(F.lower(F.replace(line, F.lit("\r"), F.lit(""))))


def _without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines whose hashes are in ``removed``; the others stay as they are."""
    left = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(removed, F.xxhash64(_plain_line(x))))
    return F.when(F.size(removed) == 0, text).otherwise(F.array_join(left, "\n"))


def _line_measures(text: Column) -> Column:
    def measures(lines: Column) -> Column:
        plain = F.transform(lines, _plain_line)
        return F.struct((F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                        F.transform(plain, lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("chars"))).alias("lines"))
    return _let(F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)), measures)


def frequent_lines(lines: DataFrame, least: int = LINE_TEXTS, share: float = LINE_SHARE) -> DataFrame:
    """The (``host``, ``line``) pairs found in over ``least`` texts and over ``share`` of the host's texts.

    ``lines`` has ``host``, ``text`` (a hash of the whole text) and ``line``.  Copies of a
    text count once: a document that was copied often is not boilerplate.
    """
    counted = lines.groupBy("host", "line").agg(F.count_distinct("text").alias("found")).where(F.col("found") > least)
    hosts = lines.groupBy("host").agg(F.count_distinct("text").alias("texts"))
    return counted.join(hosts, "host").where(F.col("found") > share * F.col("texts")).select("host", "line")


def quality_rules(docs: DataFrame, host: str = "source", least: int = LINE_TEXTS, share: float = LINE_SHARE,
                  left: float = LEAST_LEFT) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it.

    Needs ``doc_id``, ``text`` and the ``host`` column; other columns are ignored.  Words are
    runs without a space or the control characters tab to carriage return.  Returns
    ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 10 words, or over a fifth of them in repeated
    windows), ``boilerplate``, the share of the document's line characters that stand in
    :func:`frequent_lines`, ``kept``, and ``cleaned``, the text without these lines; a document
    with less than ``left`` outside of them is not kept.  A null text counts as empty and fails.  A null host counts as the host ''.  Every
    row gives one row, also where ids or rows repeat.
    """
    docs = docs.select("doc_id", F.coalesce(F.col(f"`{host}`").cast("string"), F.lit("")).alias("host"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))
    hashed = stored(docs.select("host", F.xxhash64("text").alias("text"), _line_measures(F.col("text"))["lines"].alias("lines")), "line-hashes")
    # One row per host with such lines, stored so that its size is known: texts are then joined where they are read.
    shared = stored(frequent_lines(hashed.select("host", "text", F.inline("lines")), least, share)
                    .groupBy("host").agg(F.collect_set("line").alias("shared")), "shared-lines")
    forget(hashed)

    def chars(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0).cast("long"), lambda total, x: total + x["chars"])

    def cleaning(found: Column) -> Column:
        def parts(removed: Column) -> Column:
            gone = chars(F.filter(found["lines"], lambda x: F.array_contains(removed, x["line"])))
            return F.struct(found["n_dup_lines"].alias("n_dup_lines"),
                            F.coalesce(gone / F.nullif(chars(found["lines"]), F.lit(0)), F.lit(0.0)).alias("boilerplate"),
                            _without_lines(F.col("text"), removed).alias("cleaned"))
        return _let(F.array_intersect(found["lines"]["line"], F.coalesce("shared", F.array().cast("array<bigint>"))), parts)
    # Each generator gives one row, and keeps its measures from being worked out again for every use.
    measured = (docs.join(shared, "host", "left")
                .select("doc_id", "text", "shared", F.length(F.regexp_replace("text", NOT_SYMBOL, "")).cast("long").alias("n_symbols"),
                        F.inline(F.array(_word_measures(F.col("text")))))
                .select("*", F.inline(F.array(_let(_line_measures(F.col("text")), cleaning)))))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measured.withColumn("base_failed", failed).select(
        *MEASURES, (~F.col("base_failed") & (1 - F.col("boilerplate") >= left)).alias("kept"), "cleaned")


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures, the verdict of the rules and the cleaned text's digest for every document, its source being the host."""
    rules = quality_rules(spark.read.parquet(f"{root}/documents.parquet"))
    return rules.select(*MEASURES, "kept", F.sha2("cleaned", 256).alias("cleaned_sha256"))
