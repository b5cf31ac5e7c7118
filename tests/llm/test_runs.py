"""Periodic runs against a search that tries every period, on word lists made up here."""

from __future__ import annotations

import random

from nimbus.llm.runs import collapse, find_runs, periodic_runs


def every_run(words: list[bytes], least: int = 12) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda run: (run[0], run[2]))


def looping_text(rng: random.Random) -> list[bytes]:
    words = [b"w%d" % rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(1, 300))]
    for _ in range(rng.randint(0, 4)):
        start = rng.randrange(len(words))
        part = words[start : start + rng.randint(1, 120)]
        words = (words[:start] + part * rng.randint(2, 4) + words[start + len(part) :])[:900]
    return words


def test_all_runs_are_found_with_their_smallest_period():
    rng = random.Random(7)
    texts = [looping_text(rng) for _ in range(250)]
    # Two halves that loop with a small period themselves, so that no place between them is chosen.
    for _ in range(120):
        loop = [b"x", b"y", b"z"][: rng.randint(1, 3)] * 100
        texts.append([word for _ in range(3) for word in loop[rng.randint(0, 5) : rng.randint(50, 200)]])
    shorter, longer = [b"a"], [b"a", b"b"]
    while len(longer) < 700:
        shorter, longer = longer, longer + shorter
    texts += [longer, [], [b"one"], [b"a"] * 500]
    assert find_runs(texts) == [every_run(words) for words in texts]


def test_only_the_first_period_is_kept():
    words = b"so we go on and on and on and on and on and on and on he said".split()
    assert collapse(words, find_runs([words])[0]) == b"so we go on and he said"


def test_runs_of_a_table(spark):
    loop = "the cat sat on a mat and "
    texts = {1: "Well, " + loop * 5 + "left", 2: None, 3: "", 4: " \n\t", 5: "short short short", 6: "é " * 12, 7: loop * 60_000}
    df = spark.createDataFrame([(i, 1, t) for i, t in texts.items()] + [(1, 2, "again"), (None, 3, "na " * 20)], "doc_id long, runs int, text string")
    rows = periodic_runs(df).collect()
    runs = {(row.doc_id, row.collapsed): [tuple(run) for run in row.runs] for row in rows}
    assert len(rows) == len(texts) + 2
    assert runs[1, "Well, the cat sat on a mat and left"] == [(1, 35, 7)]
    assert runs[2, ""] == runs[3, ""] == runs[4, ""] == runs[5, "short short short"] == runs[1, "again"] == []
    assert runs[6, "é"] == [(0, 12, 1)] and runs[None, "na"] == [(0, 20, 1)]
    assert runs[7, loop.strip()] == [(0, 420_000, 7)]
    assert periodic_runs(df.limit(0)).count() == 0
