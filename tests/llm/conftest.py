"""Small made-up corpora that hold the odd rows every operator must take."""

from __future__ import annotations

import os
import random

import pytest


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    """Made-up prose of ``n`` words."""
    draw = random.Random(seed)
    words = ["".join(draw.choice(["th", "er", "on", "an", "re", "st", "é"]) for _ in range(draw.randint(1, 4))) for _ in range(n)]
    return ". ".join(" ".join(words[i : i + 9]).capitalize() for i in range(0, n, 9)) + "."


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    base = prose(1, 120)
    return [
        base,
        base,
        base.replace(" er", " ER", 1),
        prose(2, 80) + "\n" + base[100:400] + "\n" + prose(3, 60),
        None,
        "",
        " \t\n ",
        "word",
        "aaaa" * 120,
        "ab ab ab ab ab " * 40,
        "日本語のテキスト。 " * 30 + "   don't  I'll\r\n\r\n 123 ٣٤ !?",
        prose(4, 4000),
        prose(5, 90) + "\n" + prose(5, 90),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """One row per text, one of them stored twice, one without an id, with columns named like internal ones."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[0], "en", "s1", 0)]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'x' as row_number", "1 as fingerprint", "2 as KEY", "3 as spans", "4 as language", "5 as words", "6 as copies"
    )
    return frame.repartition(3).checkpoint()


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.where("doc_id < -1")


@pytest.fixture(scope="session")
def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
