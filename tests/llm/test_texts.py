"""Operators over documents against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from estatelens.llm import bpe, language, mixing, quality_model, quality_rules, repeats, simhash
from estatelens.llm.components import connected_components
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows_of(docs):
    return [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]


def test_token_ids_are_those_of_the_tokenizer_and_decode_to_the_text(docs, nothing, ranks_path):
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.load_ranks(ranks_path), special_tokens={})
    got = bpe.decode(bpe.encode(docs, ranks_path), ranks_path).collect()
    want = Counter((d, tuple(own.encode_ordinary(t or "")), (t or "").encode()) for d, t in rows_of(docs))
    assert Counter((r["doc_id"], tuple(r["ids"]), bytes(r["decoded"])) for r in got) == want
    assert bpe.encode(nothing, ranks_path).count() == 0


def test_mix_reaches_targets_and_repeats_no_document_more_than_twice(docs, nothing, spark):
    got = mixing.mix_sizes(docs).collect()
    assert Counter((r["doc_id"], r["size"]) for r in got) == Counter((d, len(WORD.findall(t or ""))) for d, t in rows_of(docs))
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    assert mixing.mix_sizes(nothing).count() == 0
    many = spark.range(3000).selectExpr("id % 2900 as doc_id", "repeat('w ', int(id % 50)) as text", "if(id % 3 = 0, 'a', string(id % 7)) as source")
    sizes = mixing.mix_sizes(many).groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 50 for r in sizes)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(F.size(F.regexp_extract_all("text", F.lit(WORD.pattern), F.lit(0))))).first()[0] == sum(r["taken"] for r in got)


def test_mix_decides_every_document_of_many_sources(spark):
    rows = spark.range(1500).selectExpr(
        "id as row", "xxhash64(id) as order", "if(id < 300, null, id % 40) as source", "id % 50 + 1 as size", "0.3D as share"
    )
    rows = rows.withColumn("source", F.col("source").cast("string"))
    # Far more sources than rows in a group, and one source of many groups.
    got = mixing.draw_copies(rows, flight_rows=7).toPandas()
    assert sorted(got["row"]) == list(range(1500)) and set(got["share"]) == {0.0, 1.0}
    words = got.assign(taken=got["share"] * got["size"]).groupby("source", dropna=False)[["taken", "size"]].sum()
    assert ((words["taken"] - 0.3 * words["size"]).abs() <= 50).all()


def test_every_source_comes_within_a_median_document_of_its_target(spark):
    # Made-up sources with a few documents that are larger than all others together in places.
    sizes = [[5000 // (k + 1) ** 2 + 30 + (k * 37 + s * 11) % 90 for k in range(20 + 15 * s)] for s in range(12)]
    rows = [(f"s{s:02d}", "w " * n) for s, own in enumerate(sizes) for n in own]
    docs = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(rows)], "doc_id long, source string, text string")
    mix = mixing.mix_sizes(docs).groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    median = {sum(own): sorted(own)[len(own) // 2] for own in sizes}
    assert len(mix) == 12 and all(abs(r["taken"] - r["target"]) <= median[r["source_size"]] for r in mix)


def test_targets_stop_at_the_cap_and_share_the_excess_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 100)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # 465 words by weights 3, 1, 2, 3: "a" and the last source stop at twice their size, b and c share 245.
    assert got == {"a": 20, "b": pytest.approx(245 / 3), "c": pytest.approx(490 / 3), None: 200}


def test_measures_of_quality_rules(docs, nothing):
    def measures(text):
        words = WORD.findall(text or "")
        triples = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(triples)
        covered = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)

    got = quality_rules.judge_quality(docs)
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert Counter((r["doc_id"], *[r[c] for c in columns]) for r in got.collect()) == Counter((d, *measures(t)) for d, t in rows_of(docs))
    assert {r["doc_id"] for r in got.where("kept").collect()} >= {0, 3, 11}
    assert quality_rules.judge_quality(nothing).count() == 0


def test_repeats_are_found_around_a_window_with_a_similar_hash(spark):
    # Made-up words: the hashes of both windows end in the same 40 bits.
    text = "w1364725 and so w2038906 and so w1364725 and so"
    got = quality_rules.text_measures(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert got.first()["n_repeat_words"] == 6


def test_simhash_groups_are_the_components_of_close_fingerprints(docs, nothing):
    rows = rows_of(docs)
    prints = [simhash.fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min(d for (d, _), h in zip(rows, group, strict=True) if h == g and d is not None) for g in group}
    got = Counter((r["doc_id"], r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect())
    assert got == Counter((d, f"{p:016x}", least[g]) for (d, _), p, g in zip(rows, prints, group, strict=True))
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(least.values()))
    assert simhash.near_duplicate_groups(nothing).count() == simhash.keep_one_per_group(nothing).count() == 0


def test_every_close_pair_is_found(spark):
    base = 0x0123456789ABCDEF
    flips = [0, 1, 0b1111, (1 << 62) | (1 << 40) | (1 << 20) | 1, 0b11111, (1 << 13) | (1 << 26) | (1 << 39) | (1 << 52)]
    values = [base ^ f for f in flips]
    got = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    want = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4}
    assert {(r["a"], r["b"]) for r in got} == want


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (7, 6), (6, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 160)}, 6: 6, 7: 6}


def test_strings_that_start_earlier_are_cut(docs, nothing):
    seen, want = set(), Counter()
    rows = Counter(rows_of(docs))
    last = (1 << 63) - 1
    for (doc, text), times in sorted(rows.items(), key=lambda r: last if r[0][0] is None else r[0][0]):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        want[(doc, len(data), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest())] += times
    got = repeats.without_repeats(docs).collect()
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in got) == want
    assert repeats.remove_repeats(docs).columns == docs.columns
    assert repeats.without_repeats(nothing).count() == 0


def test_languages_follow_text_and_declaration(spark, docs, nothing):
    # Made-up words of two languages.
    pairs = [("en", "the thing with that other there "), ("fr", "les eaux étaient très élevées ")]
    rows = [(i, words * 9, lang if i != 4 else "fr", "h") for i in range(40) for lang, words in [pairs[i % 2]]]
    rows += [(100, None, "fr", None), (101, "中文字符" * 90, None, None)]
    found = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), declared="lang", host="source")
    got = {r["doc_id"]: r["language"] for r in found.collect()}
    assert got[4] == "en" and got[5] == "fr" and got[100] == "fr" and got[101] is None
    assert language.keep_known_languages(docs).columns == docs.columns
    assert language.identify_languages(nothing, declared="lang").count() == 0


def test_declarations_count_by_their_language_alone(spark):
    # Made-up words of two languages, declared in many ways.
    said = ["en-GB", "EN", "en_us", " en ", "de", "de-Latn-AT", "english (UK)", "", None]
    rows = [(i, "wo ist das haus " * 9 if (c or "").startswith("de") else "where is the house " * 9, c) for i, c in enumerate(said)]
    found = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), declared="lang")
    assert [r["language"] for r in found.orderBy("doc_id").collect()] == ["en"] * 4 + ["de"] * 2 + ["en"] * 3


def test_a_rare_language_is_learned_among_many_documents(spark):
    # Made-up words of two languages, the second in 1 of 2,000 documents.
    rows = spark.range(60_000).selectExpr(
        "id as doc_id",
        "if(id % 2000 = 7, 'les eaux étaient très élevées là où ', 'the thing with that other there ') as text",
        "if(id % 2000 = 7, 'fr', 'en') as lang",
    )
    found = language.identify_languages(rows.withColumn("text", F.repeat("text", F.lit(9))), declared="lang")
    got = {(r["lang"], r["language"]): r["count"] for r in found.groupBy("lang", "language").count().collect()}
    assert got == {("en", "en"): 59_970, ("fr", "fr"): 30}


def test_quality_scores_tell_held_out_noise_from_prose(spark, docs):
    def noise(i):
        # Made-up prose with symbols behind every word.
        return " ".join(w + "###" for w in prose(i, 40).split())

    rows = [(prose(i, 40), 1) for i in range(60)] + [(noise(i), 0) for i in range(60)]
    model = quality_model.fit_quality(spark.createDataFrame(rows, "text string, quality int"))
    held = spark.createDataFrame([(i, prose(i, 40) if i % 2 else noise(i)) for i in range(1000, 1040)], "doc_id long, text string")
    assert all((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in quality_model.score_quality(held, model).collect())
    scores = quality_model.score_quality(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= r["score"] <= 1 for r in scores)
