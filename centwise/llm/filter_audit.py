"""How filters on documents interact: what each one removes in every order, and what only it would catch.

Filters A to D look at one text; E finds texts that a document with a smaller doc_id has
too. For E, texts are dealt to tasks by ranges of text. A range begins at a prefix, and
prefixes grow longer where many texts begin alike. Each task inserts its whole texts into a
compressed trie whose terminals hold the smallest doc_id. Tasks that read documents use a
trie too, so that a text with many copies is sent on once by each. What is left of a
document is a mask of the filters it fails; all orders follow from counts of masks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations, permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centwise.llm.words import Chunk, chunks

FILTERS = "ABCDE"
COPY = 16  # the bit of filter E
#: Bytes of text that a task reading documents holds in its trie; bounds its memory.
TRIE_BYTES = 32 << 20
#: Bytes of text in each range, or in each share of a range that can't be cut further. Small, so that tasks get equally much.
RANGE_BYTES = 256 << 10
#: Texts from which the ranges are drawn. They only balance the tasks.
RANGE_SAMPLE = 20_000

_SYMBOL = np.array([chr(b) in "#$%&*|" for b in range(256)])


def failures(chunk: Chunk) -> np.ndarray:
    """The mask of the filters A to D that each text of a chunk, in its own letter case, fails.

    A (1): under 50 words; B (2): fewer than 65 in 100 words are distinct; C (4): more than
    5 in 100 characters are A to Z; D (8): any of # $ % & * |.
    """
    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[chunk.text_bounds])

    words = np.diff(chunk.word_bounds)
    bits = np.uint64(max(1, int(chunk.n_texts - 1).bit_length()))  # texts in the upper bits, word hashes below
    keys = np.sort(chunk.text_of_word.astype(np.uint64) << np.uint64(64) - bits | chunk.word_hashes() >> bits)
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    distinct = np.bincount((keys[new] >> np.uint64(64) - bits).astype(np.int64), minlength=chunk.n_texts)
    capitals = per_text((chunk.data - np.uint8(65)) < 26)
    characters = per_text((chunk.data & 0xC0) != 0x80)
    return (words < 50) + 2 * (100 * distinct < 65 * words) + 4 * (100 * capitals > 5 * characters) + 8 * (per_text(_SYMBOL[chunk.data]) > 0)


class Trie:
    """A compressed trie of byte strings. A node is [label, children by first byte, smallest doc_id, what is known of its rows]."""

    def __init__(self) -> None:
        self.root = [b"", {}, None, None]
        self.n_bytes = 0

    def node(self, text: bytes) -> list:
        """The node at which text ends, made if need be."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None, None]
                self.n_bytes += len(text) - at + 200
                return child
            if not text.startswith(child[0], at):
                common = _common(child[0], text, at)
                upper = node[1][text[at]] = [child[0][:common], {child[0][common]: child}, None, None]
                child[0] = child[0][common:]
                child = upper
            node, at = child, at + len(child[0])
        return node

    def insert(self, text: bytes, doc_id: int, known: Counter) -> tuple[int, Counter] | None:
        """Add rows of one document, and return the rows that this shows to be copies of a smaller doc_id's text."""
        node = self.node(text)
        if node[2] is None or doc_id < node[2]:
            beaten = None if node[2] is None else (node[2], node[3])
            node[2], node[3] = doc_id, known
            return beaten
        if doc_id > node[2]:
            return doc_id, known
        node[3] = node[3] + known
        return None

    def originals(self) -> Iterator[tuple[bytes, int, Counter]]:
        """Each text with its smallest doc_id and what is known of that document's rows."""
        open_nodes = [(b"", self.root)]
        while open_nodes:
            before, node = open_nodes.pop()
            text = before + node[0]
            if node[2] is not None:
                yield text, node[2], node[3]
            open_nodes += [(text, child) for child in node[1].values()]


def _common(label: bytes, text: bytes, at: int) -> int:
    """How many first bytes label shares with text from a position on; not all of them."""
    same, different = 0, len(label)
    while different - same > 1:
        middle = (same + different) // 2
        if text.startswith(label[same:middle], at + same):
            same = middle
        else:
            different = middle
    return same


_ROWS = "doc_id long, source string, mask int, n long"
_WITH_TEXT = _ROWS + ", range int, share int, text binary"


def _rows(found: list[tuple], with_text: bool) -> pa.RecordBatch:
    fields = [("doc_id", pa.int64()), ("source", pa.string()), ("mask", pa.int32()), ("n", pa.int64())]
    fields += [("range", pa.int32()), ("share", pa.int32()), ("text", pa.binary())] if with_text else []
    columns = zip(*found) if found else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, (_, t) in zip(columns, fields)], names=[f for f, _ in fields])


def _judge(range_starts: list[bytes], shares: int):
    """A task's function over documents: rows with their masks, and one text for each that may have a copy elsewhere."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nameless: Counter = Counter()
        trie = Trie()
        for batch in batches:
            found = []
            ids, sources = batch.column("doc_id").to_pylist(), batch.column("source").to_pylist()
            for chunk in chunks(batch.column("text"), lower=False):
                data, bounds = chunk.data.tobytes(), chunk.text_bounds.tolist()
                for row, (mask, a, b) in enumerate(zip(failures(chunk).tolist(), bounds, bounds[1:]), chunk.first):
                    if ids[row] is None:
                        nameless[sources[row], mask] += 1
                    elif copy := trie.insert(data[a:b], ids[row], Counter({(sources[row], mask): 1})):
                        found += _copies(*copy, row)
                if trie.n_bytes > TRIE_BYTES:
                    yield _rows(_originals(trie, range_starts, shares), True)
                    trie = Trie()
            yield _rows(found, True)
        yield _rows(_originals(trie, range_starts, shares), True)
        yield _rows([(None, source, mask, n, -1, 0, None) for (source, mask), n in nameless.items()], True)

    return run


def _copies(doc_id: int, known: Counter, spread: int) -> list[tuple]:
    # Rows without a text only pass through the next tasks; they are spread over them.
    return [(doc_id, source, mask | COPY, n, -1, spread, None) for (source, mask), n in known.items()]


def _originals(trie: Trie, range_starts: list[bytes], shares: int) -> list[tuple]:
    return [
        (doc_id, source, mask, n, bisect_right(range_starts, text), hash_share(text, shares), text)
        for text, doc_id, known in trie.originals() for (source, mask), n in known.items()
    ]


def hash_share(text: bytes, shares: int) -> int:
    """Which share of a range a text belongs to; equal texts always share it."""
    return int.from_bytes(text[-8:], "little") * 0x9E3779B97F4A7C15 % (1 << 64) * shares >> 64


def _find_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's function over rows sorted by range and share: one trie for each of these."""
    trie, at = Trie(), None
    for batch in batches:
        found = []
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            doc_id, source, mask, n, text_range, share, text = row
            if text is None:
                found.append(row[:4])
                continue
            if at != (text_range, share):
                found += _known(trie)
                trie, at = Trie(), (text_range, share)
            if copy := trie.insert(text, doc_id, Counter({(source, mask): n})):
                found += [c[:4] for c in _copies(*copy, 0)]
        yield _rows(found, False)
    yield _rows(_known(trie), False)


def _known(trie: Trie) -> list[tuple]:
    return [(doc_id, source, mask, n) for _, doc_id, known in trie.originals() for (source, mask), n in known.items()]


def text_ranges(texts: DataFrame, n_ranges: int, n_texts: int) -> list[bytes]:
    """The prefixes at which the ranges of texts begin, from a sample of distinct texts.

    Prefixes have 16 characters. Where one of them would fill more than a range, the texts
    under it are looked at again with four times as many, until they differ or end.
    """
    if n_ranges < 2:
        return []
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < min(1.0, RANGE_SAMPLE / n_texts) * (1 << 30)
    texts = texts.where(drawn).select("text", F.xxhash64("text").alias("hash"))
    settled: list[str] = []
    length, under = 16, None
    while True:
        prefix = F.substring("text", 1, length)
        part = texts if under is None else texts.where(F.substring("text", 1, length // 4).isin(under))
        rows = part.select(prefix.alias("prefix"), (F.length("text") > length).alias("longer"), "hash").distinct().collect()
        most = max(1, (len(settled) + len(rows)) // n_ranges) if under is None else most
        open_prefixes = {p for p, n in Counter(r.prefix for r in rows if r.longer).items() if n > most}
        settled += [r.prefix for r in rows if not (r.longer and r.prefix in open_prefixes)]
        if not open_prefixes:
            break
        length, under = 4 * length, sorted(open_prefixes)
    starts = sorted(s.encode() for s in settled)
    return sorted({starts[len(starts) * i // n_ranges] for i in range(1, n_ranges)}) if starts else []


def failed_filters(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, source, mask, n): n rows of documents (doc_id, text, source) that fail the filters of mask.

    A null text is an empty one. Rows that repeat a doc_id are no copies of each other.
    Rows without a doc_id are neither copies nor originals.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    n_texts, n_bytes = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    n_tries = 1 + n_bytes // RANGE_BYTES
    ranges = text_ranges(texts, min(n_tries, RANGE_SAMPLE // 20), n_texts)
    shares = -(-n_tries // (len(ranges) + 1))
    judged = texts.mapInArrow(_judge(ranges, shares), _WITH_TEXT)
    return judged.repartition("range", "share").sortWithinPartitions("range", "share").mapInArrow(_find_copies, _ROWS)


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, for each source (part; null: empty).

    Rows: part, filter_order, step, and counts of documents: kept after the step; removed by
    it; redundant, which fail its filter but were gone before; unique_fails, which fail no other filter;
    good_lost and toxic_lost, the removed ones that labels (doc_id, quality, toxic) call good
    or toxic; shapley, what the filter removes in all orders together. A document counts as
    good or toxic if any of its labels says so. An empty table has no parts.
    """
    named = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    counts = (
        failed_filters(documents).join(named, "doc_id", "left")
        .groupBy(F.coalesce("source", F.lit("")).alias("part"), "mask", "good", "toxic").agg(F.sum("n").alias("n"))
    )
    bits = {f: 1 << i for i, f in enumerate(FILTERS)}
    cases = [
        (sum(bits[x] for x in before), bits[f], factorial(size) * factorial(len(FILTERS) - 1 - size))
        for f in FILTERS for size in range(len(FILTERS)) for before in combinations(FILTERS.replace(f, ""), size)
    ]
    case = F.explode(F.array(*(F.struct(F.lit(b).alias("before"), F.lit(f).alias("filter"), F.lit(o).alias("orders")) for b, f, o in cases)))
    fails, gone = F.col("mask").bitwiseAND(F.col("filter")) != 0, F.col("mask").bitwiseAND(F.col("before")) != 0
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    by_case = counts.withColumn("case", case).select("*", "case.*").groupBy("part", "before", "filter", "orders").agg(
        total(~gone & ~fails).alias("kept"), total(~gone & fails).alias("removed"), total(gone & fails).alias("redundant"),
        total(F.col("mask") == F.col("filter")).alias("unique_fails"),
        total(~gone & fails & F.col("good")).alias("good_lost"), total(~gone & fails & F.col("toxic")).alias("toxic_lost"),
    )
    by_case = by_case.withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter")))
    steps = [
        ("".join(order), step + 1, sum(bits[f] for f in order[:step]), bits[order[step]])
        for order in permutations(FILTERS) for step in range(len(FILTERS))
    ]
    orders = documents.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    return by_case.join(F.broadcast(orders), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
