"""The corpus pipeline, stage by stage, on a small made-up corpus."""

from __future__ import annotations

import hashlib
import re

import tiktoken

import corpus_pipeline
from estatelens.llm import bpe
from estatelens.llm.tables import stored
from tests.llm.conftest import SCHEMA, prose


def test_every_stage_decides_what_it_is_for(spark, ranks_path):
    texts = {i: prose(i, 60 + i) for i in range(60)}
    passage = prose(500, 70)
    texts |= {60: texts[3], 61: texts[3] + " ", 62: texts[4] + "\n" + passage, 63: texts[5] + "\n" + passage, 64: "中文字符" * 90, 65: ""}
    rows = [(i, t, "en" if i != 64 else None, f"s{i % 3}", len(t)) for i, t in texts.items()]
    docs, left = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), name)
        left[name] = docs.collect()
        assert name == "tokens" or docs.schema.names == [c.split()[0] for c in SCHEMA.split(", ")]

    ids = {name: {r["doc_id"] for r in found} for name, found in left.items()}
    # No declared language fits the one text in other letters.
    assert ids["language"] == set(texts) - {64}
    assert ids["near_duplicates"] == ids["language"] - {60, 61}
    # Of the shared passage one copy stays, at its first place.
    kept = {r["doc_id"]: r["text"] for r in left["repeated_passages"]}
    assert ids["repeated_passages"] == ids["near_duplicates"] and passage in kept[62] and passage[20:-20] not in kept[63]
    assert all(kept[i] == texts[i] for i in range(60))
    # One word and a half for every word there was, in whole documents.
    words = {i: len(re.findall(r"\S+", t)) for i, t in kept.items()}
    mixed = sum(words[r["doc_id"]] for r in left["source_mix"])
    assert abs(mixed - 1.5 * sum(words.values())) <= 3 * 120
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.load_ranks(ranks_path), special_tokens={})
    want = sorted((r["doc_id"], own.encode_ordinary(r["text"]), hashlib.sha256(r["text"].encode()).hexdigest()) for r in left["source_mix"])
    assert sorted((r["doc_id"], r["ids"], r["decoded_sha256"]) for r in left["tokens"]) == want
