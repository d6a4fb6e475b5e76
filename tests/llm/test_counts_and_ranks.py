"""Token counts, filter interactions and ranked search against brute-force versions."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from itertools import permutations

import pytest
import sentencepiece
from pyspark.sql import functions as F

from estatelens.llm import filter_audit, ranked_search, token_counts
from estatelens.session import work_location
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_are_those_of_the_tokenizer(spark, docs, nothing, piece_model):
    odd = spark.createDataFrame([(50, "a▁b  <s> </s>\x00 ▁"), (51, "a b  <s> </s>\x00  ")], "doc_id long, text string")
    docs = docs.select("doc_id", "text").union(odd)
    encoder = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    got = token_counts.count_tokens(docs, piece_model, work_location(spark, "counts")).collect()
    want = Counter((r["doc_id"], len((r["text"] or "").encode()), len(encoder.encode(r["text"] or ""))) for r in docs.collect())
    assert Counter((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in got) == want
    assert token_counts.count_tokens(nothing, piece_model, work_location(spark, "counts")).count() == 0


def test_stored_counts_are_used_and_only_new_texts_are_added(spark, piece_model, tmp_path):
    cache = work_location(spark, "counts")
    with open(piece_model, "rb") as file:
        model = file.read()
    first = spark.createDataFrame([(1, "one text"), (2, "one text"), (3, "another")], "doc_id long, text string")
    token_counts.count_tokens(first, piece_model, cache)
    own = token_counts.cached_counts(spark, cache, token_counts.tokenizer_version(model))
    assert own.count() == 2
    # Another tokenizer version shares nothing with this one.
    assert token_counts.cached_counts(spark, cache, token_counts.tokenizer_version(model + b" ")).count() == 0
    wrong = own.select(F.lit(token_counts.tokenizer_version(model)).alias("tokenizer"), "digest", F.lit(1000).cast("long").alias("n_tokens"))
    token_counts.VersionedParts(spark, cache, "run").write(wrong, "made-up")
    more = first.union(spark.createDataFrame([(4, "new words")], first.schema))
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(more, piece_model, cache).collect()}
    assert [got[i] for i in (1, 2, 3)] == [1000] * 3 and got[4] < 10


def failures(rows):
    """Filters that each ``(doc_id, text)`` fails, by their definition."""
    for doc, text in rows:
        text = text or ""
        words = WORD.findall(text)
        yield {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text and d < doc for d, t in rows),
        }


def test_every_step_of_every_filter_order(spark, docs, texts):
    extra = ["word # " * 300, "Abc DEF " * 150, prose(7, 400), prose(7, 400), prose(8, 300) + " 100%", prose(7, 400)]
    rows = [(i, t, f"s{i % 2}" if i % 5 else None) for i, t in enumerate(texts + extra)]
    labels = [(i, int(i % 2), int(i % 3 == 0)) for i in range(0, len(rows), 2)] + [(4, 1, 0), (None, 1, 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("fails", F.lit("x"))
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.filter_interactions(filter_audit.failure_counts(frame, marks)).collect()}
    fails = list(failures([r[:2] for r in rows]))
    good, toxic = {d for d, q, _ in labels if q}, {d for d, _, t in labels if t}
    want, over_all = {}, Counter()
    for part in {r[2] or "" for r in rows}:
        own = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i in left if fails[i][f]]
                left = [i for i in left if not fails[i][f]]
                failing = [i for i in own if fails[i][f]]
                only = sum(sum(fails[i].values()) == 1 for i in failing)
                counts = (len(left), len(gone), len(failing) - len(gone), only, len(good.intersection(gone)), len(toxic.intersection(gone)))
                want[part, order, step] = counts
                over_all[part, f] += len(gone)
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    assert {k: tuple(r[c] for c in columns) for k, r in got.items()} == want
    assert all(r["shapley"] == over_all[p, order[step - 1]] for (p, order, step), r in got.items())


def test_filters_take_repeated_rows_and_no_rows(docs, nothing, spark):
    marks = spark.createDataFrame([(0, 1, None), (0, None, 1)], "doc_id long, quality int, toxic int")
    counts = filter_audit.failure_counts(docs, marks)
    # Three documents hold the first text, one of them without an id.
    assert counts.agg(F.sum("n"), F.sum("good"), F.sum("toxic")).first()[:] == (docs.count(), 1, 1)
    copies = counts.where(F.col("fails").bitwiseAND(16) != 0).agg(F.sum("n")).first()[0]
    assert copies == docs.count() - docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert filter_audit.filter_interactions(filter_audit.failure_counts(nothing, marks)).count() == 0


def best_documents(rows, items, top=10):
    """``(item, rank, doc, score)`` by the scoring formula, all documents for all items."""
    counts = [(doc, Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))) for doc, text in rows]
    counts = [(doc, c) for doc, c in counts if c]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    for item, text in items:
        terms, scored = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")], []
        for doc, c in counts:
            m = 25 + 75 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            if score > 0:
                scored.append((-score, math.inf if doc is None else doc))
        for rank, (score, doc) in enumerate(sorted(scored)[:top], 1):
            yield item, rank, None if doc == math.inf else doc, -score


@pytest.mark.parametrize("query_rows", [1000, 3])
def test_the_best_documents_of_every_query(spark, docs, nothing, texts, monkeypatch, query_rows):
    monkeypatch.setattr(ranked_search, "BUCKET_ROWS", 16)
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    rows += [(100 + i, prose(i % 90, 5 + i % 60)) for i in range(300)] + [(1000 + i, texts[0]) for i in range(30)]
    items = [(1, texts[0][:200]), (2, prose(3, 30)), (3, "ABC-word word"), (4, None), (5, "日本語のテキスト"), (6, " .. "), (7, "absent"), (7, "absent"), (8, prose(40, 25))]
    got = ranked_search.rank_documents(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(5).checkpoint(), spark.createDataFrame(items, "item_id long, text string"), query_rows=query_rows
    )
    assert sorted(map(tuple, got.collect())) == sorted(best_documents(rows, items))
    assert ranked_search.rank_documents(nothing, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert ranked_search.rank_documents(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
