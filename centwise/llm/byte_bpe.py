"""Byte-level BPE encoding and decoding with a public vocabulary, as recursive SQL inside each task.

A task cuts its texts into pieces by the vocabulary's split pattern and gives every piece
it has not met before to an embedded DuckDB as rows (word, position, token). A recursive
query joins neighbouring tokens with the merge table and contracts each word's leftmost
pair of lowest rank, until no word has a pair left. An ordered aggregation turns tokens
back into bytes. Encoded texts are binary values of little-endian unsigned 32-bit ids.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centwise.llm.tables import small_batches

#: The split pattern that the vocabularies of this family are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, which no piece of the pattern crosses except by one leading blank.
_SPACE = "\t-\r \x85\xa0  -     　"
_STRETCHES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Pieces for one query; bounds its memory.
_PIECES_AT_ONCE = 10_000
#: Stretches of text whose tokens a worker remembers, twice: newer and older ones; bounds its memory.
_REMEMBERED = 120_000
#: Bytes of text that are encoded at once.
_BYTES_AT_ONCE = 512 << 10

# The rows of a word keep their order from round to round, so its next token is simply the
# next row; a row out of order is an error. A word's rows of its last round are its state; a
# word still open after the last round allowed goes on from there in the next query.
ENCODE_ROUNDS = """
WITH RECURSIVE step(round, word, pos, id) AS (
  SELECT 0, word, pos, id FROM tokens
  UNION ALL
  (WITH pairs AS (
     SELECT word, pos, merged::BIGINT * 4294967296 + pos AS priority,
            CASE WHEN following > pos THEN following ELSE error('rows of a word out of order') END AS following
     FROM (SELECT *, lead(id) OVER () AS next_id, lead(pos) OVER () AS following, lead(word) OVER () AS next_word
           FROM step) t
     JOIN merges m ON m.left_id = t.id AND m.right_id = t.next_id AND t.next_word = t.word),
   best AS (SELECT word, min(priority) AS priority, arg_min(following, priority) AS absorbed FROM pairs GROUP BY word)
   SELECT round + 1, s.word, s.pos, CASE WHEN s.pos = priority % 4294967296 THEN (priority // 4294967296)::INTEGER ELSE id END
   FROM step s JOIN best b ON s.word = b.word
   WHERE s.pos <> absorbed AND round < 60)
)
SELECT word, pos, id, round
FROM step JOIN (SELECT word, max(round) AS round FROM step GROUP BY word) USING (word, round)
ORDER BY word, pos
"""

DECODE = """
SELECT part, string_agg(characters, '' ORDER BY pos) AS characters
FROM encoded JOIN vocabulary USING (id) GROUP BY part ORDER BY part
"""


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """A vocabulary file of lines "base64 rank", by default the multilingual one in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class _Coder:
    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.n_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.n_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT_PATTERN)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        # Joins run as written: rows of the left side pass through in their order.
        self.db.execute("SET disabled_optimizers = 'join_order,build_side_probe_side'")
        merges = [
            (ranks[token[:k]], ranks[token[k:]], rank)
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        ]
        left, right, merged = np.array(merges, dtype=np.int32).reshape(-1, 3).T
        self._table("merges", left_id=left, right_id=right, merged=merged)
        # Bytes travel through SQL as the characters with the same numbers.
        self._table("vocabulary", id=list(ranks.values()), characters=[t.decode("latin-1") for t in ranks])

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _query(self, sql: str, name: str, **columns) -> pa.Table:
        self.db.register(name, pa.table(columns))
        try:
            return self.db.sql(sql).to_arrow_table()
        finally:
            self.db.unregister(name)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, which is not itself in the vocabulary."""
        out: list[bytes] = [b""] * len(pieces)
        sizes = np.array([len(p) for p in pieces])
        word = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        pos = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        while len(word):
            found = self._query(ENCODE_ROUNDS, "tokens", word=word, pos=pos, id=ids)
            word, pos, ids, rounds = (found.column(i).to_numpy() for i in range(4))
            still_open = rounds == 60
            data = ids.astype("<u4").tobytes()
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            for w, a, b in zip(word[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(word)]):
                out[w] = data[4 * a : 4 * b]
            word, pos, ids = word[still_open], pos[still_open], ids[still_open]
        return out

    def _pieces(self, stretch: str) -> list[str]:
        word = stretch.rstrip(".,")  # most stretches are a word, perhaps with a mark after it
        if word.removeprefix(" ").isalpha():
            return [word, stretch[len(word) :]] if len(word) < len(stretch) else [word]
        return self.split.findall(stretch)

    def learn(self, stretches: list[str]) -> None:
        """Encode new stretches of text, each a run of other characters with its leading blank, or of white space."""
        known = self.known
        cut = [self._pieces(s) for s in stretches]
        ids: dict[str, bytes] = {}
        todo = []
        for piece in {p for pieces in cut for p in pieces}:
            if (before := known.get(piece)) is not None:  # a piece is a stretch where nothing adjoins it
                ids[piece] = before
            elif (rank := self.ranks.get(piece.encode())) is not None:
                ids[piece] = rank.to_bytes(4, "little")
            else:
                todo.append(piece)
        for i in range(0, len(todo), _PIECES_AT_ONCE):
            part = todo[i : i + _PIECES_AT_ONCE]
            ids.update(zip(part, self.encode_pieces([p.encode() for p in part])))
        known.update(zip(stretches, (ids[pieces[0]] if len(pieces) == 1 else b"".join([ids[p] for p in pieces]) for pieces in cut)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        cut = [_stretches(t or "") for t in texts]
        known = self.known
        if new := {s for stretches in cut for s in stretches if s not in known}:
            if len(known) + len(new) > _REMEMBERED:
                self.older, self.known = known, {}
                known = self.known
                new = {s for stretches in cut for s in stretches}
            older = self.older
            known.update({s: older[s] for s in new if s in older})
            self.learn([s for s in new if s not in known])
        return [b"".join([known[s] for s in stretches]) for stretches in cut]

    def decode(self, encoded: list[bytes | None]) -> list[bytes]:
        """The bytes of each encoded text."""
        sizes = np.array([len(e or b"") // 4 for e in encoded], dtype=np.int64)
        ids = np.frombuffer(b"".join(e or b"" for e in encoded), "<u4").astype(np.int32)
        pos = np.arange(len(ids), dtype=np.int32)
        found = self._query(DECODE, "encoded", part=pos >> 12, pos=pos, id=ids)
        data = "".join(found.column(1).to_pylist()).encode("latin-1")
        ends = np.concatenate([[0], np.cumsum(self.n_bytes[ids])])[np.cumsum(sizes)].tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]


def _stretches(text: str) -> list[str]:
    """Cut a text where the split pattern always does: before a blank, and around other white space."""
    if text and not any(x in text for x in ("\0", "  ", "\n\n", " \n", "\n ")) and text[0] not in " \n" and text[-1] not in " \n":
        cut = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        if len(cut) - text.count("\n") == len(text.split()):  # no other white space
            return cut
    return _STRETCHES.findall(text)


def _coded(ranks, steps: tuple[str, ...]):
    """A task's function: adds token_ids from text, or decoded from token_ids, or one after the other."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _worker_coder(ranks)
        for batch in small_batches(batches, "text" if "token_ids" in steps else "token_ids", _BYTES_AT_ONCE):
            for step in steps:
                given = batch.column("text" if step == "token_ids" else "token_ids").to_pylist()
                batch = batch.append_column(step, pa.array(coder.encode(given) if step == "token_ids" else coder.decode(given), pa.binary()))
            yield batch

    return run


_CODERS: dict[int, _Coder] = {}


def _worker_coder(ranks) -> _Coder:
    """The worker's coder, built once for a vocabulary."""
    key = hash(frozenset(ranks.value.items()))
    if key not in _CODERS:
        _CODERS.clear()
        _CODERS[key] = _Coder(ranks.value)
    return _CODERS[key]


def _with_codes(given: DataFrame, ranks: dict[bytes, int], *steps: str) -> DataFrame:
    schema = T.StructType([*given.schema.fields, *(T.StructField(step, T.BinaryType()) for step in steps)])
    return given.mapInArrow(_coded(given.sparkSession.sparkContext.broadcast(ranks), steps), schema)


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], *, decode: bool = False) -> DataFrame:
    """The rows of documents with token_ids, the ids of text as little-endian unsigned 32-bit integers.

    Null texts count as empty and have no tokens. Strings that look like special tokens
    are ordinary text. A column of documents named token_ids is replaced. With decode, the
    ids are also decoded again by the same worker, into a column decoded as by decode_texts.
    """
    given = documents.withColumn("text", F.col("text").cast("string"))
    steps = ("token_ids", "decoded") if decode else ("token_ids",)
    return _with_codes(given.drop(*steps), ranks, *steps)


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The rows of encoded with decoded, the bytes that token_ids stands for (null: none)."""
    return _with_codes(encoded.drop("decoded"), ranks, "decoded")
