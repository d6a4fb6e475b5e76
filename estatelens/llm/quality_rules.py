"""Document quality from many weak rules, without labels.

Every rule looks at one property of a text and votes good (1), bad (-1) or
abstains (0).  How far each rule can be trusted is estimated from the votes
alone: expectation-maximisation over the table of vote patterns, which has at
most three to the number of rules rows however many documents there are.  A
document is kept when the votes make good quality likelier than not, so one
failing rule does not decide alone unless it has earned that weight.

Everything is built from Spark's own expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.tables import WORD_PATTERN, read_corpus, stored

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_WHITE = " \t\n\x0b\f\r"
_ROUNDS = 50
#: Beliefs about the rules before any document is seen: bad votes are rare among
#: good documents, while a bad document usually breaks one or two rules only.
GOOD_SHARE = 0.9
VOTES_IF_GOOD = {-1: 0.005, 0: 0.145, 1: 0.85}
VOTES_IF_BAD = {-1: 0.3, 0: 0.2, 1: 0.5}
BELIEF_SHARE = 0.1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _repeat_words(words: Column) -> Column:
    """Number of words inside three-word windows that the text has more than once.

    Windows are sorted by their hash, then position, so equal windows become
    neighbours; their words are then compared.
    """

    def window(i: Column) -> Column:
        digest = F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return F.struct(digest.alias("digest"), i.alias("place"))

    def same(x: Column, y: Column) -> Column:
        equal = x["digest"] == y["digest"]
        for k in range(3):
            equal = equal & (F.get(words, x["place"] + k) == F.get(words, y["place"] + k))
        return F.coalesce(equal, F.lit(False))

    def covered(places: Column) -> Column:
        spans = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(spans, F.lit(0), lambda a, n: a + n)

    def repeated(windows: Column) -> Column:
        twice = F.filter(windows, lambda x, i: same(x, F.get(windows, i - 1)) | same(x, F.get(windows, i + 1)))
        return _let(F.sort_array(F.transform(twice, lambda x: x["place"])), covered)

    found = _let(F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)), repeated)
    return F.when(F.size(words) > 3, found).otherwise(0).cast("long")


def text_measures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What the rules look at, one row per document; a null text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: _without(line, _WHITE) > 0)
    words = F.regexp_extract_all(body, F.lit(WORD_PATTERN), F.lit(0))
    counted = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeat_words(w).alias("repeats")))
    line_counts = _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        counted.alias("words"),
        line_counts.alias("lines"),
        _without(body, _WHITE).cast("long").alias("word_chars"),
        (F.length(body) - _without(body, SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length(body) - _without(body, ".,;:")).alias("n_stops"),
        (F.length(body) - _without(body, "!?")).alias("n_calls"),
        (F.length(body) - F.length(F.regexp_replace(body, r"\p{Lu}+", ""))).alias("n_capitals"),
    ).select(
        "doc_id",
        F.col("words.n").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.col("lines.n") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
        F.col("words.repeats").alias("n_repeat_words"),
        F.col("lines.n").alias("n_lines"),
        "n_stops",
        "n_calls",
        "n_capitals",
    )


def _vote(measure: Column, good: Column, bad: Column) -> Column:
    return F.when(measure.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The rules over :func:`text_measures`; a text without words makes all abstain.

    Several rules see the same defect from different sides, as votes can only
    be trusted for agreeing with other votes.
    """
    words = F.when(F.col("n_words") > 0, F.col("n_words"))
    length = F.col("word_chars") / words
    symbols = F.col("n_symbols") / words
    repeats = F.col("n_repeat_words") / words
    stops = F.col("n_stops") / words
    calls = F.col("n_calls") / words
    characters = F.when(F.col("word_chars") > 0, F.col("word_chars"))
    capitals, marked = F.col("n_capitals") / characters, F.col("n_symbols") / characters
    marks = F.col("n_stops") + F.col("n_calls") + F.col("n_symbols")
    ordinary = F.col("n_stops") / F.when(marks > 0, marks)
    lines = F.col("n_dup_lines") / F.when(F.col("n_lines") > 1, F.col("n_lines"))
    return {
        "word_length": _vote(length, length.between(3, 10), (length < 2) | (length > 15)),
        "symbols": _vote(symbols, symbols < 0.05, symbols > 0.2),
        "repeated_words": _vote(repeats, repeats < 0.2, repeats > 0.5),
        "repeated_lines": _vote(lines, lines < 0.1, lines > 0.5),
        "punctuation": _vote(stops, stops.between(0.03, 0.5), stops < 0.01),
        "calls": _vote(calls, calls < 0.1, calls > 0.4),
        "capitals": _vote(capitals, capitals < 0.2, capitals > 0.5),
        "marked_characters": _vote(marked, marked < 0.02, marked > 0.05),
        "ordinary_marks": _vote(ordinary, ordinary > 0.8, ordinary < 0.5),
    }


def fit_rules(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[dict[int, float]]]:
    """Log odds of good quality before any vote, and what each vote of each rule adds.

    ``patterns`` are vote tuples with their number of documents.  The estimate
    starts from, and is held by, the beliefs below, which count as much as a
    tenth of the documents: without them the two classes could drift to any
    two properties that occur together.
    """
    rules = len(patterns[0][0]) if patterns else 0
    belief = 1.0 + sum(n for _, n in patterns) * BELIEF_SHARE

    def log_ratio(good: float, bad: float) -> float:
        return math.log(good / bad)

    prior = log_ratio(GOOD_SHARE, 1 - GOOD_SHARE)
    added = [{v: log_ratio(VOTES_IF_GOOD[v], VOTES_IF_BAD[v]) for v in (-1, 0, 1)} for _ in range(rules)]
    for _ in range(_ROUNDS):
        good = [{v: belief * p for v, p in VOTES_IF_GOOD.items()} for _ in range(rules)]
        bad = [{v: belief * p for v, p in VOTES_IF_BAD.items()} for _ in range(rules)]
        all_good, all_bad = belief * GOOD_SHARE, belief * (1 - GOOD_SHARE)
        for votes, n in patterns:
            odds = prior + sum(added[r][v] for r, v in enumerate(votes))
            share = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
            all_good += n * share
            all_bad += n * (1 - share)
            for r, v in enumerate(votes):
                good[r][v] += n * share
                bad[r][v] += n * (1 - share)
        prior = log_ratio(all_good, all_bad)
        added = [
            {v: log_ratio(g[v] / sum(g.values()), b[v] / sum(b.values())) for v in (-1, 0, 1)}
            for g, b in zip(good, bad, strict=True)
        ]
    return prior, added


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The measures of every document with ``base_failed``, ``quality`` (a probability) and ``kept``.

    Too short texts and texts that mostly repeat themselves fail the base
    checks and are not kept, whatever the rules say.  An empty table gives an
    empty result; rows that repeat an id are judged one by one.
    """
    votes = rule_votes()
    measures = text_measures(docs, doc_id, text).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    )
    voted = stored(measures.withColumns({f"votes_{name}": vote for name, vote in votes.items()}), "votes")
    columns = [f"votes_{name}" for name in votes]
    # What fails the base checks is decided already and says nothing about the rules.
    counted = voted.where("not base_failed").groupBy(*columns).count().orderBy(*columns).collect()
    prior, added = fit_rules([(tuple(row[c] for c in columns), row["count"]) for row in counted])
    odds = F.lit(float(prior))
    for name, weights in zip(columns, added, strict=False):
        odds = odds + F.when(F.col(name) == 1, weights[1]).when(F.col(name) == -1, weights[-1]).otherwise(weights[0])
    return voted.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of an export folder are worth keeping, and the measures behind it."""
    return judge_quality(read_corpus(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
