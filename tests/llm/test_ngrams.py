"""The language model against exact counts, on texts made up here."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from nimbus.llm import ngrams

SCHEMA = "doc_id long, text string, score int"


def story(rng: random.Random) -> str:
    """Words that mostly follow each other in a fixed order."""
    word, words = rng.randrange(40), []
    for _ in range(rng.randint(3, 200)):
        words.append(f"Word{word}" if rng.random() < 0.97 else f"rare{rng.randrange(10**6)}")
        word = (word * 7 + 3) % 40 if rng.random() < 0.8 else rng.randrange(40)
    return "  ".join(words)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(11)
    return {i: story(rng) for i in range(300)} | {400: None, 401: "", 402: " \n", 403: "É é", 404: "new " * 100_000}


def base(text: str | None, counts: Counter) -> tuple[int, int, float]:
    tokens = [*(text or "").encode().lower().split(), b"\n"]
    scale = counts.total() + len(counts) + 1
    return len(tokens), sum(counts[t] > 0 for t in tokens), sum(math.log10((counts[t] + 1) / scale) for t in tokens)


def test_counts_are_exact_and_pairs_help(spark, texts):
    df = spark.createDataFrame([(i, text, 1) for i, text in texts.items()], SCHEMA).repartition(4)
    counts = Counter(t for i, text in texts.items() if i < 250 for t in [*text.encode().lower().split(), b"\n"])
    model = ngrams.fit_language_model(df.where("doc_id < 250"))
    assert (model.n_tokens, model.n_words) == (counts.total(), len(counts))
    whole = {row.doc_id: row for row in ngrams.language_model_scores(df, model).collect()}
    assert whole.keys() == texts.keys()
    for i, text in texts.items():
        size, known, score = base(text, counts)
        assert (whole[i].n_tokens, whole[i].n_known) == (size, known)
        assert whole[i].base_score == pytest.approx(score, rel=1e-9)
        assert whole[i].score <= 0
    held = [whole[i] for i in range(250, 300)]
    assert sum(row.score for row in held) > 0.7 * sum(row.base_score for row in held)


def test_rare_words_and_small_parts_give_the_same_scores(spark, texts, monkeypatch):
    df = spark.createDataFrame([(i, text, 1) for i, text in texts.items() if i != 404], SCHEMA)
    monkeypatch.setattr(ngrams, "PAGE_TEXT", 20_000)
    model = ngrams.fit_language_model(df)
    assert model.n_pages > 5
    scores = lambda size: {row.doc_id: (row.n_known, round(row.base_score, 6), round(row.score, 6)) for row in ngrams.language_model_scores(df, model, size).collect()}
    one = scores(2**28)
    assert scores(4000) == one
    monkeypatch.setattr(ngrams, "FREQUENT", 0.01)
    few = scores(2**28)
    assert {i: row[:2] for i, row in few.items()} == {i: row[:2] for i, row in one.items()}


def test_the_filter_gives_levels_back(spark):
    times = {f"w{i}": n for i, n in enumerate([1, 2, 3, 4, 7, 30, 500])}
    df = spark.createDataFrame([(i, f"{word} " * n, 1) for i, (word, n) in enumerate(times.items())], SCHEMA)
    part, last = next(ngrams._filter_parts(ngrams.fit_language_model(df), 2**28))
    tokens = ngrams.Tokens(pa.array(list(times)))
    counts = ngrams.COUNTS[part.levels(tokens.hashes[tokens.number[::2]])]
    assert last and np.allclose(counts, list(times.values()), rtol=0.25) and counts[:3].tolist() == [1, 2, 3]
    strangers = np.random.default_rng(1).integers(0, 2**63, 5000, np.uint64)
    assert (part.levels(strangers) > 0).mean() < 0.04


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b", 1), (None, None, 1), (1, "a b", 1)], SCHEMA)
    model = ngrams.fit_language_model(df.limit(0))
    rows = ngrams.language_model_scores(df, model).collect()
    assert sorted((row.n_tokens, row.n_known, row.base_score, row.score) for row in rows) == [(1, 0, 0, 0), (3, 0, 0, 0), (3, 0, 0, 0)]
    assert ngrams.language_model_scores(df.limit(0), model).count() == 0
