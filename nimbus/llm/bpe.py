"""Byte-level BPE encoding and decoding with recursive DuckDB queries.

A text is cut into words by the split pattern of the vocabulary. Every new
word of a partition is encoded by one recursive query: rows of (word,
position, token) join the merge table, the leftmost pair of lowest rank of
each word is contracted, and so on until no word has a pair left. Decoding
joins token ids with the vocabulary and concatenates in order. Spark spreads
the documents; DuckDB only sees the new words of one slice of one partition.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from heapq import heapify, heappop, heappush
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from nimbus.llm.batches import map_batches, starts_of

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the Unicode property has it (Python's own \s also takes 1C to 1F).
SPACE = r"\t-\r \x85\xa0  -     　"
#: Letters and numbers among the first 256 characters.
LATIN_LETTERS = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
LATIN_NUMBERS = r"0-9\xb2\xb3\xb9\xbc-\xbe"

#: Words of which a Python worker remembers the encoding; beyond it starts anew.
REMEMBERED_WORDS = 400_000

#: Bytes of new words that one query encodes.
WORD_BYTES_AT_ONCE = 200_000

#: Texts with more characters than this are split and encoded in parts of so many words.
LONG_TEXT, WORDS_AT_ONCE = 2_000_000, 200_000

#: Tokens that one query decodes; longer texts are decoded in parts.
TOKENS_AT_ONCE = 200_000

#: Longer words (in bytes) are encoded by a heap: the recursive query keeps every step, which grows with the square of a word.
LONG_WORD = 300

CONTRACT_WORDS = """
WITH RECURSIVE state(step, word, position, token, next_token, next_position) AS (
    SELECT 0, word, position, token, next_token, position + 1 FROM new_words
    UNION ALL
    (WITH paired AS MATERIALIZED (
        SELECT state.*, (merges.merged::BIGINT << 32) + position AS merge_order
        FROM state LEFT JOIN merges ON (state.token::BIGINT << 32) + state.next_token = merges.pair
    ), best AS MATERIALIZED (
        SELECT word, min(merge_order) AS merge_order, arg_min(next_position, merge_order) AS absorbed
        FROM paired WHERE merge_order IS NOT NULL GROUP BY word
    ), change AS MATERIALIZED (
        SELECT best.word, best.merge_order & 4294967295 AS place, (best.merge_order >> 32)::INT AS merged,
               best.absorbed, paired.next_token, paired.next_position
        FROM best JOIN paired ON paired.position = best.absorbed
    )
    SELECT step + 1, paired.word, position,
           CASE WHEN position = place THEN merged ELSE token END,
           CASE WHEN position = place THEN change.next_token
                WHEN paired.next_position = place THEN merged ELSE paired.next_token END,
           CASE WHEN position = place THEN change.next_position ELSE paired.next_position END
    FROM paired JOIN change ON paired.word = change.word
    WHERE position <> absorbed)
), steps AS MATERIALIZED (SELECT step, word, position, token FROM state)
SELECT word, token FROM steps JOIN (SELECT word, max(step) AS step FROM steps GROUP BY word) USING (word, step)
ORDER BY position
"""

CONCATENATE_TOKENS = """
SELECT text, string_agg(characters, '' ORDER BY position) AS characters
FROM new_tokens JOIN vocabulary USING (token)
GROUP BY text ORDER BY text
"""


@cache
def _splitters() -> tuple[re.Pattern, regex.Pattern]:
    latin = (
        f"'(?:[stmd]|re|ve|ll)| ?[{LATIN_LETTERS}]+| ?[{LATIN_NUMBERS}]+| ?[^{SPACE}{LATIN_LETTERS}{LATIN_NUMBERS}]+"
        f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
    )
    return re.compile(latin), regex.compile(SPLIT.replace(r"^\s", "^" + SPACE).replace(r"\S", f"[^{SPACE}]").replace(r"\s", f"[{SPACE}]"))


def _splitter(text: str) -> re.Pattern | regex.Pattern:
    latin, full = _splitters()
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return full
    return latin


def split_words(text: str) -> list[str]:
    """The matches of the split pattern; together they are the whole text."""
    return _splitter(text).findall(text)


def split_long_text(text: str) -> Iterator[list[str]]:
    """The same matches, a limited number at a time."""
    matches = _splitter(text).finditer(text)
    while words := [match[0] for match in islice(matches, WORDS_AT_ONCE)]:
        yield words


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by rank, and the merge table that follows from them."""

    tokens: tuple[bytes, ...]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file: a base64 token and its rank on each line, ranks from 0."""
        with open(path, "rb") as file:
            ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, file))}
        return cls(tuple(ranks[i] for i in range(len(ranks))))

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self.tokens)}

    @cached_property
    def byte_tokens(self) -> np.ndarray:
        return np.array([self.ranks[bytes([byte])] for byte in range(256)], np.int32)

    def merges(self) -> pa.Table:
        """Every pair of tokens that together are a token."""
        rank = self.ranks.get
        found = [((left << 32) + right, merged) for merged, token in enumerate(self.tokens) for cut in range(1, len(token)) if (left := rank(token[:cut])) is not None and (right := rank(token[cut:])) is not None]
        return pa.table({"pair": pa.array([pair for pair, _ in found], pa.int64()), "merged": pa.array([merged for _, merged in found], pa.int32())})


class Coder:
    """Encodes and decodes in one Python worker, remembering words it has met in a task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.encoded: dict[str, bytes] = {}
        # one character for each byte, so that parts of a character can be joined as text
        characters = pa.table({"token": pa.array(range(len(vocabulary.tokens)), pa.int32()), "characters": [token.decode("latin-1") for token in vocabulary.tokens]})
        self.tables = {"merges": vocabulary.merges(), "vocabulary": characters}

    @cached_property
    def connection(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        for name, rows in self.tables.items():
            connection.register("rows_of_table", rows)
            connection.execute(f"CREATE TABLE {name} AS FROM rows_of_table")
            connection.unregister("rows_of_table")
        return connection

    def forget(self) -> None:
        """Drop the words met and close the database, which opens again when needed; idle workers would keep both."""
        self.encoded.clear()
        if "connection" in self.__dict__:
            self.__dict__.pop("connection").close()

    def _query(self, sql: str, name: str, rows: dict) -> pa.Table:
        self.connection.register(name, pa.table(rows))
        return self.connection.sql(sql).to_arrow_table()

    def _learn_words(self, words: list[str]) -> None:
        whole = self.vocabulary.ranks.get
        rest = []
        for word in words:
            token = whole(raw := word.encode())
            if token is None and len(raw) > LONG_WORD:
                self.encoded[word] = self._contract_long(raw)
            elif token is None:
                rest.append((word, raw))
            else:
                self.encoded[word] = token.to_bytes(4, "little")
        sizes = np.cumsum([len(raw) for _, raw in rest])
        cuts = np.searchsorted(sizes, np.arange(WORD_BYTES_AT_ONCE, sizes[-1] if rest else 0, WORD_BYTES_AT_ONCE)).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(rest)], strict=True):
            if end > start:
                self._contract(rest[start:end])

    def _contract_long(self, raw: bytes) -> bytes:
        rank, ends = self.vocabulary.ranks.get, list(range(1, len(raw) + 1))
        before = list(range(-1, len(raw) - 1))
        pairs = [(found, i, i + 2) for i in range(len(raw) - 1) if (found := rank(raw[i : i + 2])) is not None]
        heapify(pairs)
        alive = bytearray(b"\1" * len(raw))
        while pairs:
            _, start, end = heappop(pairs)
            middle = ends[start]
            if not alive[start] or middle >= len(raw) or ends[middle] != end or middle >= end:
                continue
            ends[start], alive[middle] = end, 0
            if end < len(raw):
                before[end] = start
                if (found := rank(raw[start : ends[end]])) is not None:
                    heappush(pairs, (found, start, ends[end]))
            if before[start] >= 0 and (found := rank(raw[before[start] : end])) is not None:
                heappush(pairs, (found, before[start], end))
        return np.array([rank(raw[i : ends[i]]) for i in range(len(raw)) if alive[i]], "<u4").tobytes()

    def _contract(self, words: list[tuple[str, bytes]]) -> None:
        lengths = np.array([len(raw) for _, raw in words])
        tokens = self.vocabulary.byte_tokens[np.frombuffer(b"".join(raw for _, raw in words), np.uint8)]
        following = np.append(tokens[1:], -1).astype(np.int32)
        following[np.cumsum(lengths) - 1] = -1
        rows = {"word": np.repeat(np.arange(len(words), dtype=np.int32), lengths), "position": np.arange(len(tokens)), "token": tokens, "next_token": following}
        out = self._query(CONTRACT_WORDS, "new_words", rows)
        counts = np.bincount(out["word"].to_numpy(), minlength=len(words))
        packed, ends = out["token"].to_numpy().astype("<u4").tobytes(), (np.cumsum(counts) * 4).tolist()
        for (word, _), start, end in zip(words, [0, *ends], ends, strict=False):
            self.encoded[word] = packed[start:end]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        ids = {i: b"".join(self._encode_words([words])[0] for words in split_long_text(text)) for i, text in enumerate(texts) if len(text) > LONG_TEXT}
        short = iter(self._encode_words([split_words(text) for text in texts if len(text) <= LONG_TEXT]))
        return [ids[i] if i in ids else next(short) for i in range(len(texts))]

    def _encode_words(self, split: list[list[str]]) -> list[bytes]:
        if len(self.encoded) > REMEMBERED_WORDS:
            self.encoded.clear()
        seen: set[str] = set()
        for words in split:
            seen.update(words)
        self._learn_words([word for word in seen if word not in self.encoded])
        return [b"".join(map(self.encoded.__getitem__, words)) for words in split]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that token ids stand for."""
        parts: list[list[bytes]] = [[] for _ in ids]
        tokens = np.frombuffer(b"".join(ids), "<u4").astype(np.int32)
        texts = np.repeat(np.arange(len(ids), dtype=np.int32), [len(packed) // 4 for packed in ids])
        for start in range(0, len(tokens), TOKENS_AT_ONCE):
            part = slice(start, start + TOKENS_AT_ONCE)
            rows = {"text": texts[part], "position": np.arange(len(tokens[part])), "token": tokens[part]}
            out = self._query(CONCATENATE_TOKENS, "new_tokens", rows)
            for text, characters in zip(out["text"].to_pylist(), out["characters"].to_pylist(), strict=True):
                parts[text].append(characters.encode("latin-1"))
        return [b"".join(found) for found in parts]


@cache
def _coder(vocabulary: Vocabulary) -> Coder:
    return Coder(vocabulary)


def default_vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode(documents: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """doc_id and token_ids (little-endian unsigned 32-bit integers) of every text.

    Null and empty texts have no tokens. The vocabulary is read once, where the
    job is built, and sent along; its size doesn't depend on the data.
    """
    sent = documents.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary_path or default_vocabulary_path()))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = _coder(sent.value).encode([text or "" for text in batch.column(1).to_pylist()])
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "token_ids"])

    return map_batches(documents.select("doc_id", "text"), step, "doc_id long, token_ids binary", lambda: _coder(sent.value).forget())


def decode(encoded: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Adds text_bytes, which the token_ids of each row stand for."""
    sent = encoded.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary_path or default_vocabulary_path()))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [packed or b"" for packed in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(_coder(sent.value).decode(ids), pa.binary())], names=["doc_id", "token_ids", "text_bytes"])

    return map_batches(encoded.select("doc_id", "token_ids"), step, "doc_id long, token_ids binary, text_bytes binary", lambda: _coder(sent.value).forget())
