"""Each operator against a brute-force version, on rows made up here, odd ones included."""

from __future__ import annotations

import gc
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from nimbus.llm import bpe, decontamination, licenses, neighbours, pseudonyms, quality, repeats, simhash, toxicity, warc
from nimbus.llm.components import connected_components

WORDS = "the river was of old stone and many small boats lay under a grey sky while rain fell on quiet fields".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing", "ér"]) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    shared = prose(900, 14)
    rows = {i: prose(i, 5 + i * 7) for i in range(30)}
    rows |= {40: rows[12], 41: rows[12] + " End", 42: rows[20].replace("river", "lake", 1), 43: None, 44: "", 45: " \n ", 46: "a" * 400, 47: "a" * 120}
    rows |= {50 + i: f"{prose(100 + i, 20)} {shared} {prose(200 + i, 9)}" for i in range(6)}
    rows |= {60: "Licensed under CC BY-NC 4.0. All rights reserved, all rights reserved.", 61: "GNU General\nPublic License", 62: rows[29] * 40}
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", 1) for i, t in texts.items()], "doc_id long, text string, lang string, component_id int").repartition(3)


def answers(df) -> dict:
    return {row[0]: row for row in df.collect()}


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 50), (61, 60), (60, None)], "x long, y long")
    assert {row.node: row.component_id for row in connected_components(links).collect()} == {i: 1 for i in range(2, 41)} | {61: 60}


def test_phrases_are_found_everywhere(documents, texts):
    found = answers(licenses.scan_licenses(documents))
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        row, starts = found[doc_id], [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert "cc-by-nc" in found[60].labels


def test_license_texts_are_found_whole_and_in_part(spark):
    known = licenses.common_texts()
    texts = {i: f"{prose(i, 40)}\nCopyright 2020 The Authors\n{text}\n{prose(i + 50, 40)}" for i, text in enumerate(known.values())}
    texts |= {50: " ".join(known["mit"].split()[:60]), 51: "You may bake this bread on Sundays only and must share it with all neighbours", 52: prose(1, 3000)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = answers(licenses.scan_licenses(documents))
    for i, label in enumerate(known):
        assert label in found[i].labels.split(",") and found[i].score == 1
    assert "mit" not in found[50].labels.split(",") and any(span.label == "mit" and 0.3 < span.covered < 0.5 for span in found[50].spans)
    assert found[51].labels == found[52].labels == "" and not found[51].spans and not found[52].spans
    own = answers(licenses.scan_licenses(documents, {"bread": texts[51], "short": "all neighbours of Ann", "none": ""}))
    assert own[51].labels == "bread" and [(s.first_word, s.last_word, s.covered) for s in own[51].spans] == [(0, 14, 1.0)]


def test_repeated_runs_are_removed_exactly(documents, texts):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    first: dict[bytes, int] = {}
    for doc_id in sorted(raw):
        for i in range(len(raw[doc_id]) - 49):
            first.setdefault(raw[doc_id][i : i + 50], doc_id)
    found = answers(repeats.remove_repeats(documents))
    for doc_id, text in raw.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < doc_id:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        row = found[doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), sum(gone), len(re.findall(b"\1+", gone)))
        assert row.kept == kept and row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_only_texts_with_long_repeats_are_searched(spark):
    """Short phrases in common send nothing, and the answers are one row for each parcel and range of keys at most."""
    apart = {i: "".join(random.Random(i).choices("abcdefghij", k=200)) + " in the county of Kent" for i in range(200)}
    parcels = repeats._parcels(spark.createDataFrame(list(apart.items()), "doc_id long, text string"))
    assert repeats._stretches(parcels, 4).count() == 0
    passage = prose(999, 60)
    shared = spark.createDataFrame([(i, text + passage) for i, text in apart.items()], "doc_id long, text string").repartition(3)
    parcels = repeats._parcels(shared)
    assert 0 < repeats._stretches(parcels, 4).mapInArrow(repeats._search, "parcel long, spans binary").count() <= (4 + 1) * parcels.count()
    assert all(row.n_removed >= len(passage.encode()) for row in repeats.remove_repeats(shared).where("doc_id > 0").collect())


def test_runs_that_end_in_zeros_or_spaces_differ(spark):
    texts = [(i, "a" * 49 + end) for i, end in enumerate(["", "\0", " ", "\n", "\0 ", "b"])]
    found = answers(repeats.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")))
    assert [found[i].n_removed for i in range(6)] == [0, 0, 0, 0, 50, 0]


def test_repeated_ids_are_judged_by_their_own_text(spark):
    one, two = prose(1, 40), prose(2, 90)
    df = spark.createDataFrame([(1, one), (5, one), (5, two), (5, two), (7, two), (None, two)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in repeats.remove_repeats(df).collect())
    a, b = len(one.encode()), len(two.encode())
    assert found == [(0, b, 0), (1, a, 0), (5, a, a), (5, b, 0), (5, b, 0), (7, b, b)]


def _fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(part.encode(), 42) for part in parts]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def _reachable(ids: list[int], linked) -> dict[int, int]:
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if group[b] < group[a] and linked(a, b):
                    group[a], changed = group[b], True
    return group


def test_fingerprints_and_groups(documents, texts):
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    groups = _reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = simhash.near_duplicate_groups(documents).collect()
    assert {row.doc_id: (row.fingerprint, row.component_id) for row in found} == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    kept = simhash.first_of_each_group(documents)
    assert {row.doc_id for row in kept.collect()} == set(groups.values()) and kept.columns == documents.columns


def test_close_fingerprints_meet_for_any_differing_bits(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        value = rng.getrandbits(64)
        near = value
        for bit in rng.sample(range(64), 3):
            near ^= 1 << bit
        rows.append((2 * i, np.uint64(value).view(np.int64).item(), np.uint64(near).view(np.int64).item()))
    keys = lambda name: simhash.band_keys(F.col(name), 3)
    df = spark.createDataFrame(rows, "id long, a long, b long")
    assert df.where(F.arrays_overlap(keys("a"), keys("b"))).count() == 300


def test_embedding_links(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    vectors = {i: (centres[i % 12] + rng.standard_normal(16) * (0.05 if i % 2 else 0.4)).tolist() for i in range(200)}
    labels = {i: i % 3 for i in vectors} | {5: None}
    vectors |= {300: None, 301: [0.0] * 16, 302: [float("nan")] * 16, 303: [None] * 16, 304: vectors[1], 305: vectors[1]}
    labels |= {i: 1 for i in range(300, 306)}
    df = spark.createDataFrame([(i, v, labels[i]) for i, v in vectors.items()], "vec_id long, embedding array<float>, label int")
    rows = {i: np.array(np.float32(v), float) for i, v in vectors.items() if i not in (300, 301, 302, 303)}
    linked = lambda a, b: a in rows and b in rows and labels[a] is not None and labels[a] == labels[b] and rows[a] @ rows[b] / np.linalg.norm(rows[a]) / np.linalg.norm(rows[b]) >= 0.98
    groups = _reachable(list(vectors), linked)
    expected = {i: (sum(linked(i, j) for j in vectors if j != i), groups[i], groups[i] == i) for i in vectors}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in neighbours.link_embeddings(df).collect()} == expected


def test_token_ids_equal_the_tokenizer_library(spark, documents, texts):
    vocabulary = bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("same", pat_str=bpe.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    found = answers(bpe.decode(bpe.encode(documents)))
    for doc_id, text in texts.items():
        assert np.frombuffer(found[doc_id].token_ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert found[doc_id].text_bytes == (text or "").encode()


def test_idle_workers_keep_no_words_and_no_database(spark, documents):
    bpe.decode(bpe.encode(documents)).collect()

    def held(batches):
        coders = [found for found in gc.get_objects() if type(found) is bpe.Coder]
        for _ in batches:
            pass
        yield pa.RecordBatch.from_pydict({"coders": [len(coders)], "words": [sum(len(c.encoded) for c in coders)], "open": [sum("connection" in vars(c) for c in coders)]})

    rows = spark.range(0, 32, 1, 32).mapInArrow(held, "coders long, words long, open long").collect()
    assert sum(row.coders for row in rows) > 0
    assert {(row.words, row.open) for row in rows} == {(0, 0)}


def test_a_very_long_text_is_coded_in_parts():
    vocabulary = bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("same", pat_str=bpe.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    paragraph = prose(3, 2000) + " 東京 it's  \n\n  12,500 naïve \x1c "
    texts = ["one", paragraph * (20_000_000 // len(paragraph)), "", "two"]
    coder = bpe.Coder(vocabulary)
    ids = coder.encode(texts)
    assert [len(packed) // 4 > bpe.TOKENS_AT_ONCE for packed in ids] == [False, True, False, False]
    assert all(np.array_equal(np.frombuffer(packed, "<u4"), library.encode_ordinary(text)) for packed, text in zip(ids, texts, strict=True))
    assert coder.decode(ids) == [text.encode() for text in texts]


def test_archives_give_back_every_page(spark, tmp_path):
    page = lambda i: f"<p>{prose(i, 300)}</p>"
    html = {i: page(i) for i in range(40)} | {50: page(3), 51: page(3), 52: "short", 53: "short", 54: None, 55: "", 56: "x" * 3_000_000}
    df = spark.createDataFrame([(i, f"https://example.com/{i} é\n", h) for i, h in html.items()], "page_id long, url string, html string").repartition(3)
    files = warc.write_archives(df, f"file://{tmp_path}/archive")
    for size in (700, 32_000_000):
        found = {int(r.record_id.removeprefix("urn:page:")): r for r in warc.read_archives(files, size).collect()}
        assert found.keys() == html.keys()
        for i, text in html.items():
            raw, refers = (text or "").encode(), 51 if i in (3, 50) else None
            assert (found[i].record_type, found[i].refers_to) == (("revisit", f"urn:page:{refers}") if refers else ("response", None))
            assert (found[i].payload_bytes, found[i].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
            assert found[i].payload == (b"" if refers else raw)


def test_pseudonyms_keep_formats_and_links(spark):
    # personal values made up for this test
    values = ["4111 1111 1111 1111", "+1 (578) 555-6437", "anna.92@mail.example.com", "27.36.101.217", "1987-03-02", "2024-02-29", "password=46e94e737034288186", "(212) 555-0147", "020 7946 0958", "078-05-1120", "1900-12-31"]
    shapes = [re.sub("[a-z]", "a", re.sub("[0-9]", "9", v)) for v in values]
    clean = ["4111 1111 1111 1112 fails its check", "In 2024 we sold 1500 boats.", "", None, "1.2.3 is a version"]
    df = spark.createDataFrame([(i, f"Call {v} now, {v}!", "x") for i, v in enumerate(values)] + [(i + 20, t, None) for i, t in enumerate(clean)], "doc_id long, text string, value string")
    found = {row.doc_id: row.text for row in pseudonyms.pseudonymise(df, "key").collect()}
    assert [found[i + 20] for i in range(len(clean))] == clean
    for i, (value, shape) in enumerate(zip(values, shapes, strict=True)):
        one, two = re.fullmatch("Call (.*) now, (.*)!", found[i]).groups()
        assert one == two != value
        if i != 3:
            assert re.sub("[a-z]", "a", re.sub("[0-9]", "9", one)) == shape
    digits = [int(c) for c in re.sub(r"\D", "", found[0][5:24])]
    assert (sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2])) % 10 == 0
    days = spark.sql("SELECT date_format(date_add(DATE'1901-01-01', CAST(id * 9 AS INT)), 'yyyy-MM-dd') AS text FROM range(8000)")
    assert pseudonyms.pseudonymise(days).distinct().count() == 8000


def test_very_long_texts_get_pseudonyms(spark):
    # personal values made up for this test
    letters = "x" * 1_000_000
    df = spark.createDataFrame([(1, letters), (2, f"{letters} anna.92@mail.example.com"), (3, "a.b-" * 250_000)], "doc_id long, text string")
    found = {row.doc_id: row.text for row in pseudonyms.pseudonymise(df, "key").collect()}
    assert found[1] == letters and found[3] == "a.b-" * 250_000
    assert found[2].startswith(letters) and found[2].endswith("@mail.example.com") and "anna.92" not in found[2]


def test_benchmark_items_also_with_other_numbers(spark):
    question = "On market day a farmer sold 12 boxes of apples to Anna and 12 boxes of pears to her brother before noon"
    changed = question.replace("12", "37").replace("Anna", "Maria")
    mixed = question.replace("12", "37", 1).replace("12", "55")
    docs = {1: f"{prose(1, 50)}. {question}. {prose(2, 50)}", 2: f"{prose(3, 9)}. {changed}.", 3: mixed, 4: prose(4, 400), 5: None, 6: "", 7: question[:40]}
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    items = spark.createDataFrame([(9, question), (10, None), (11, "Two words"), (9, question)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.changed) for r in decontamination.find_benchmark_items(df, items).collect()}
    assert found == {(1, 9, False), (2, 9, True)}
    assert {r.doc_id for r in decontamination.remove_contaminated(df, items).collect()} == {3, 4, 5, 6, 7}


def leaks(spark, docs: dict[int, str], items: dict[int, str]) -> set[tuple[int, int, bool]]:
    tables = [spark.createDataFrame(list(rows.items()), f"{key} long, text string") for key, rows in (("doc_id", docs), ("item_id", items))]
    return {(r.doc_id, r.item_id, r.changed) for r in decontamination.find_benchmark_items(*tables).collect()}


def test_each_version_of_a_benchmark_item_is_judged_alone(spark):
    phrases = "Tom has 3 red apples in his bag and Ann has 5 red apples in her bag"
    version = lambda first, second: phrases.replace("3", first).replace("5", second)
    docs = {
        1: version("7", "9"),
        2: f"{version('7', '9')}. {prose(5, 30)}. {version('20', '40')}.",
        3: version("8", "8"),
        4: f"{version('7', '9')}. {version('20', '40').replace('and Ann', 'and also Ann')}.",
    }
    assert leaks(spark, docs, {1: phrases}) == {(i, 1, True) for i in docs}


def test_benchmark_items_of_numbers_and_short_ones_are_found_word_for_word(spark):
    items = {1: "Convert 5 km to 3000 m", 2: "2 + 2 = 4", 3: "Define entropy briefly", 4: "Anna Maria Lopez met Juan Carlos Perez", 5: "?!"}
    docs = {i: f"{prose(i, 30)} {text} {prose(i + 50, 30)}" for i, text in items.items()}
    docs |= {11: "Convert 6 km to 7000 m", 12: "2 + 3 = 5", 13: "Define entropy at length", 14: "Define entropy briefly"}
    assert leaks(spark, docs, items) == {(i, i, False) for i in range(1, 5)} | {(14, 3, False)}


def test_names_at_sentence_starts_may_change(spark):
    item = "Peter picks nine ripe plums from the old tree near home. Laura then eats four of them before supper is served"
    changed = item.replace("Peter", "Oscar").replace("Laura", "Irene")
    docs = {1: f"{prose(1, 30)}. {changed}. {prose(2, 30)}", 2: f"{prose(3, 30)} {changed}", 3: item, 4: item.replace("plums", "pears").replace("eats", "sells")}
    assert leaks(spark, docs, {1: item}) == {(1, 1, True), (2, 1, True), (3, 1, False)}


def test_classifiers_on_held_out_documents(spark):
    # insults and junk made up for this test
    def text(i: int) -> str:
        words = prose(i, 60)
        return words.upper().replace(" ", "!! ") if i % 5 == 0 else words + " you pathetic loser" * (i % 4 == 0)

    docs = spark.createDataFrame([(i, text(i)) for i in range(1200)] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0), int(i % 4 == 0 and i % 5 > 0)) for i in range(1200)] + [(7, None, None)], "doc_id long, quality int, toxic int")
    for scores, target in ((quality.quality_scores(docs, quality.fit_quality(docs, labels)), lambda i: i % 5 > 0), (toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels)), lambda i: i % 4 == 0 and i % 5 > 0)):
        rows = scores.collect()
        assert len(rows) == 1202 and all(0 <= r.score <= 1 for r in rows)
        held = [r for r in rows if r.held_out and r.doc_id < 5000]
        assert len(held) > 200 and np.mean([r.predicted == target(r.doc_id) for r in held]) > 0.98


def test_junk_anywhere_in_a_long_text_shows_in_its_statistics():
    # junk made up for this test
    clean, junk = " ".join(f"word{i}" for i in range(3000)).encode(), b"click here now " * 300
    lowest = lambda text: quality.statistics(text)[-1]
    assert lowest(clean) > 0.95 and lowest(b"") == 0
    for place in (0, len(clean) // 2, len(clean)):
        assert lowest(clean[:place] + b" " + junk + clean[place:]) < 0.1


def test_repeated_use_of_a_word_marks_toxic_texts(spark):
    # Made up: clean texts use the word once, toxic ones again and again.
    texts = [(i, prose(i, 40) + " grumbling" * (4 if i % 4 == 0 else i % 2)) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    held = toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels)).where("held_out").collect()
    assert len(held) > 100 and all(row.predicted == (row.doc_id % 4 == 0) for row in held)


def test_empty_tables(spark, documents, tmp_path):
    none = documents.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    items = spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for df in (
        licenses.scan_licenses(none), repeats.remove_repeats(none), simhash.near_duplicate_groups(none), neighbours.link_embeddings(vectors), bpe.decode(bpe.encode(none)),
        pseudonyms.pseudonymise(none), decontamination.find_benchmark_items(none, items), warc.read_archives(warc.write_archives(pages, f"{tmp_path}/none")),
        quality.quality_scores(none, quality.fit_quality(none, labels)), toxicity.toxicity_scores(none, toxicity.fit_toxicity(none, labels)),
    ):
        assert df.count() == 0
