"""License text in documents, found with a suffix automaton of license wording.

The automaton holds every run of words of all templates: characteristic lines
and full license texts. Reading a document
word by word gives, at each place, the longest run ending there that some
template has. Long runs are chained into spans of covered template text, and
whole phrases are recognised wherever they end.
"""

from __future__ import annotations

from functools import lru_cache
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame

from nimbus.llm.batches import map_batches, utf8

#: Phrases that give a label wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Characteristic wording of common licenses, by label.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "gpl-3.0": "this work is licensed under the gnu general public license version 3",
    "mit": "released under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "reserved": "all rights reserved",
}
#: Words: digits, letters in lower case and everything beyond ASCII.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Shortest run of template words that counts, words between runs of one span, and the share of a template that gives its label.
SHORTEST_RUN, WIDEST_GAP, COVERED_SHARE = 3, 3, 0.8
#: Shortest run that counts for a full text, whose shorter runs are ordinary English, and the fewest words of a part of a template.
TEXT_RUN, LEAST_PART = 5, 12


def common_texts() -> dict[str, str]:
    """Full texts of common licenses by label; of the AGPL, what sets it apart from the GPL."""
    return {path.name.removesuffix(".txt"): path.read_text("utf-8") for path in sorted(files("nimbus.llm").joinpath("license_texts").iterdir(), key=lambda path: path.name)}


class SuffixAutomaton:
    """All runs of words of several word sequences."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, above: int, word: int) -> int:
        """The state of exactly the runs one word longer than those of ``above``."""
        below = self.next[above][word]
        if self.length[below] == self.length[above] + 1:
            return below
        copy = self._state(dict(self.next[below]), self.link[below], self.length[above] + 1)
        self.link[below] = copy
        while above >= 0 and self.next[above].get(word) == below:
            self.next[above][word] = copy
            above = self.link[above]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """Longest known run that ends with this word, from the one before it."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        if word in self.next[state]:
            return self.next[state][word], length + 1
        return 0, 0


class LicenseScanner:
    """Matching statistics of texts against all templates and phrases."""

    def __init__(self, texts: dict[str, str]):
        self.words: dict[bytes, int] = {}
        number = lambda text: [self.words.setdefault(word, len(self.words) + 1) for word in text.encode().translate(WORD_BYTES).split()]
        phrases = [(label, number(text)) for text, label in PHRASES.items()]
        lines = [(label, number(text), SHORTEST_RUN) for label, text in TEMPLATES.items() if text not in PHRASES]
        templates = lines + [(label, number(text), TEXT_RUN) for label, text in texts.items()]
        self.automaton = SuffixAutomaton([sequence for _, sequence in phrases] + [sequence for _, sequence, _ in templates])
        self.phrases: dict[int, list[tuple[int, str]]] = {}
        for label, sequence in phrases:
            state = 0
            for word in sequence:
                state = self.automaton.next[state][word]
            self.phrases.setdefault(state, []).append((len(sequence), label))
        self.last_words = {sequence[-1] for _, sequence in phrases}
        self.templates = [(label, len(sequence)) for label, sequence, _ in templates]
        self.pieces: dict[tuple[int, ...], list[tuple[int, int]]] = {}
        self.sizes = set()
        for template, (_, sequence, size) in enumerate(templates):
            size = max(SHORTEST_RUN, min(size, len(sequence)))
            self.sizes.add(size)
            for i in range(len(sequence) - size + 1):
                self.pieces.setdefault(tuple(sequence[i : i + size]), []).append((template, i))

    def _covered(self, part: list[int | None]) -> dict[int, tuple[set[int], int, int]]:
        """By template: its words that a part of a text has, and where they begin and end there."""
        found: dict[int, tuple[set[int], int, int]] = {}
        for i in range(len(part)):
            for size in self.sizes:
                piece = tuple(part[i : i + size])
                for template, place in self.pieces.get(piece, ()) if len(piece) == size else ():
                    words, start, end = found.get(template, (set(), i, 0))
                    words.update(range(place, place + size))
                    found[template] = words, start, max(end, i + size - 1)
        return found

    def _ending(self, state: int, length: int) -> list[tuple[int, str]]:
        """Phrases that end where the automaton is."""
        found = []
        while state > 0:
            found += [(size, label) for size, label in self.phrases.get(state, ()) if size <= length]
            state = self.automaton.link[state]
        return found

    def scan(self, text: bytes) -> tuple:
        words = text.translate(WORD_BYTES).split()
        ids = list(map(self.words.get, words))
        places: list[tuple[int, str]] = []
        runs: list[list[int]] = []
        state = length = 0
        for at in (i for i, word in enumerate(ids) if word):
            if at and not ids[at - 1]:
                state = length = 0
            state, length = self.automaton.step(state, length, ids[at])
            if ids[at] in self.last_words:
                places += [(at - size + 1, label) for size, label in self._ending(state, length)]
            if length >= SHORTEST_RUN:
                start = at - length + 1
                if runs and start <= runs[-1][1] + 1 + WIDEST_GAP:
                    runs[-1] = [min(runs[-1][0], start), at]
                else:
                    runs.append([start, at])
        labels, best = {label for _, label in places}, 1.0 if places else 0.0
        spans, together = [], {}
        for start, end in runs:
            for template, (covered, first, last) in sorted(self._covered(ids[start : end + 1]).items()):
                label, size = self.templates[template]
                share = len(covered) / size
                best = max(best, share)
                if share >= COVERED_SHARE or len(covered) >= LEAST_PART:
                    together.setdefault(template, set()).update(covered)
                    spans.append({"label": label, "first_word": start + first, "last_word": start + last, "covered": share})
        for template, covered in together.items():
            label, size = self.templates[template]
            best = max(best, len(covered) / size)
            if len(covered) / size >= COVERED_SHARE:
                labels.add(label)
        starts = [start for start, _ in places]
        return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})), ",".join(sorted(labels)), min(1.0, best), spans


@lru_cache(maxsize=2)
def _scanner(texts: tuple[tuple[str, str], ...]) -> LicenseScanner:
    return LicenseScanner(dict(texts))


RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("covered", pa.float64())]))),
])


def scan_licenses(documents: DataFrame, texts: dict[str, str] | None = None) -> DataFrame:
    """One row per document: its words, phrase places, labels, score and template spans.

    n_base, first_word, last_word and base_labels come from whole phrases;
    labels adds templates of which most words are covered; spans also has parts
    of 12 words or more. texts are full license texts by label, by default those
    of common licenses. The score is the largest covered share of a template. Null and empty texts have no words,
    null positions, empty labels and score 0.
    """

    sent = documents.sparkSession.sparkContext.broadcast(tuple((common_texts() if texts is None else texts).items()))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        scanner = _scanner(sent.value)
        found = zip(*(scanner.scan(text) for text in utf8(batch.column(1))), strict=True)
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(values, field.type) for values, field in zip(found, list(RESULT)[1:], strict=True))], schema=RESULT)

    return map_batches(documents.select("doc_id", "text"), step, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans array<struct<label:string,first_word:long,last_word:long,covered:double>>")
