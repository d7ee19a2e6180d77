"""N-gram Jaccard join: documents whose sets of word n-grams are nearly the same.

A size-aware join with a light and a heavy side. Small sets write down every subset of
the sizes that a similar partner must share with them, so similar small sets meet at one
subset. Large sets are found by scanning inverted lists: each set keeps, of its n-grams in
order of rarity, only as many as are needed to be sure that one is shared with any similar
set. The boundary between the two lies where writing the subsets costs as much as listing
and comparing the set.

Sets that meet on a list need not be alike: they may only share a common phrase. So each
brings a signature along, about a bit for each n-gram, in which every n-gram turns one bit
over. Two signatures never differ in more bits than their sets in n-grams, which rules out
nearly all unlike pairs and no similar one. Sets that remain linked are gathered in
families and compared exactly.

No step emits all pairs of a group: lists and families are compared inside tasks, in parts
of bounded size, and only a spanning set of their links leaves them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centwise.llm.components import connected_components
from centwise.llm.tables import runs, stored
from centwise.llm.words import chunks, mix, ngram_hashes
from centwise.operators.joins import GroupJoin

#: A list of more sets than this counts as equally common as any longer one.
VERY_COMMON = 1 << 20
#: Most n-grams compared in one task at once; larger families are compared in pairs of parts.
FAMILY_PART = 1 << 20
#: Most sets of one list compared in one task at once; longer lists are compared in pairs of parts.
LIST_PART = 1 << 12
#: Most documents whose family may be sent to every executor.
BROADCAST_ROWS = 1_000_000
_ALWAYS = 1 << 30


def least_overlap(a: int, b: int, percent: int) -> int:
    """The smallest intersection with which sets of sizes a and b are similar."""
    return -(-percent * (a + b) // (100 + percent))


def subset_sizes(n: int, percent: int) -> list[int]:
    """The sizes of intersection that some similar partner of a set of size n needs."""
    partners = range(-(-percent * n // 100), 100 * n // percent + 1)
    return sorted({least_overlap(n, b, percent) for b in partners if b})


def light_boundary(percent: int) -> int:
    """The largest size up to which writing all subsets costs no more than listing and comparing a set."""
    listed = 1 + 2 * (100 - percent) / 100
    n = 1
    while sum(comb(n, k) for k in subset_sizes(n, percent)) <= max(1, listed * n):
        n += 1
    return n - 1


def _ngram_sets(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each text its place and its sorted distinct n-gram hashes; a shorter text is one n-gram."""
    for chunk in chunks(texts):
        words = chunk.word_hashes()
        grams = ngram_hashes(words, n)
        for i in range(chunk.n_texts):
            a, b = chunk.word_bounds[i], chunk.word_bounds[i + 1]
            if b - a >= n:
                found = np.sort(grams[a : b - n + 1])
                yield chunk.first + i, found[np.concatenate([[True], found[1:] != found[:-1]])]
            else:
                yield chunk.first + i, ngram_hashes(words[a:b], b - a) if b > a else words[:0]


def _set_key(grams: np.ndarray) -> int:
    return int(mix(mix(grams).sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def signature(grams: np.ndarray) -> bytes:
    """The parity of the number of n-grams that fall on each of so many bits, the next power of two from 64 on."""
    bits = 1 << max(6, int(len(grams) - 1).bit_length())
    return np.packbits(np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def _measure(n: int):
    """The size, key and signature of each text's set; a task gives the signature of equal sets once."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for _, grams in _ngram_sets(batch.column(1), n):
                key = _set_key(grams) if len(grams) else None
                sizes.append(len(grams))
                keys.append(key)
                signatures.append(None if key is None or key in seen else signature(grams))
                seen.add(key)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(signatures, pa.binary())],
                names=["id", "n_shingles", "set_key", "signature"],
            )

    return run


def _entries(n: int, percent: int, boundary: int):
    """List entries (gram, set_key, spare) of every distinct set of a task.

    A similar set lacks at most `missing` n-grams, so one of the first missing + 1 in any
    common order is shared. The order takes the n-grams of a fixed part of the hash range
    first, rarest first, then the others: only that part has to be counted.
    spare + (entries that other sets share) is how many shared entries the set must keep.
    """
    counted = np.uint64(int(2 * (100 - percent) / 100 * 2**64))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            grams, keys, spares = [], [], []
            for _, found in _ngram_sets(batch.column(0), n):
                size = len(found)
                if not size or (key := _set_key(found)) in seen:
                    continue
                seen.add(key)
                parts = []
                if size <= boundary:
                    subsets = [mix(np.array([sum(map(int, s)) & (2**64 - 1)], np.uint64) + np.uint64(k)) for k in subset_sizes(size, percent) for s in combinations(found, k)]
                    parts.append((np.concatenate(subsets), _ALWAYS))
                if 100 * size // percent > boundary:
                    missing = (100 - percent) * size // 100
                    n_counted = int(np.searchsorted(found, counted))
                    parts.append((found[: max(n_counted, missing + 1)], missing + 1 - n_counted))
                for part, spare in parts:
                    grams.append(part)
                    keys.append(np.full(len(part), key, np.int64))
                    spares.append(np.full(len(part), spare, np.int32))
            if grams:
                yield pa.RecordBatch.from_arrays(
                    [np.concatenate(grams).view(np.int64), np.concatenate(keys), np.concatenate(spares)],
                    names=["gram", "set_key", "spare"],
                )

    return run


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of entries sorted by gram and set: those whose gram several sets have, with how many have it."""
    rest = np.zeros((3, 0), np.int64)
    long_gram = None

    def out(rows: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*rows, sizes.astype(np.int64)], names=["gram", "set_key", "spare", "n_sets"])

    def finish(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
        sizes = np.diff(np.append(starts, rows.shape[1]))
        sizes = np.repeat(np.where(rows[0, starts] == long_gram, VERY_COMMON, sizes), sizes)
        if (many := sizes > 1).any():
            yield out(rows[:, many], np.minimum(sizes[many], VERY_COMMON))

    for batch in batches:
        new = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)])
        rows = np.concatenate([rest, new], axis=1)
        repeated = np.concatenate([[False], (rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] == rows[1, :-1])])
        rows = rows[:, ~repeated]
        if not rows.shape[1]:
            continue
        cut = int(np.searchsorted(rows[0], rows[0, -1]))  # the last list may go on
        if cut:
            yield from finish(rows[:, :cut])
        rest = rows[:, cut:]
        if rest.shape[1] >= VERY_COMMON:
            long_gram = rest[0, 0]
            yield out(rest[:, :-1], np.full(rest.shape[1] - 1, VERY_COMMON))
            rest = rest[:, -1:]
    if rest.shape[1]:
        yield from finish(rest)


def possibly_linked(sizes: np.ndarray, signatures: list[bytes], percent: int) -> np.ndarray:
    """For each set a place of a set that it may be linked with, directly or through others; equal for all of these."""
    bits = np.array([8 * len(s) for s in signatures])
    # Signatures by their length, and folded to half of it, to compare them with shorter ones.
    own = {b: np.flatnonzero(bits == b) for b in np.unique(bits).tolist()}
    whole = {b: np.frombuffer(b"".join(signatures[i] for i in rows), np.uint8).reshape(len(rows), -1) for b, rows in own.items()}
    place = np.zeros(len(sizes), np.int64)
    for rows in own.values():
        place[rows] = np.arange(len(rows))
    halved = {b: _halved(m) for b, m in whole.items() if b // 2 in own}
    root = np.full(len(sizes), -1)
    for first in range(len(sizes)):
        if root[first] >= 0:
            continue
        root[first], waiting = first, [first]
        while waiting:
            i = waiting.pop()
            b, at = int(bits[i]), place[i]
            for other, mine, theirs in ((b, whole, whole), (b // 2, halved, whole), (2 * b, whole, halved)):
                if other not in own or b not in mine or other not in theirs:
                    continue
                rows = own[other]
                open_rows = np.flatnonzero((root[rows] < 0) & (100 * np.minimum(sizes[rows], sizes[i]) >= percent * np.maximum(sizes[rows], sizes[i])))
                if not len(open_rows):
                    continue
                differ = np.bitwise_count(theirs[other][open_rows] ^ mine[b][at]).sum(axis=1, dtype=np.int64)
                both = sizes[rows[open_rows]] + sizes[i]
                found = rows[open_rows[(both - differ) * (100 + percent) >= 2 * percent * both]]
                root[found] = first
                waiting.extend(found.tolist())
    return root


def _halved(signatures: np.ndarray) -> np.ndarray:
    """Signatures of half as many bits of the same sets."""
    half = signatures.shape[1] // 2
    return signatures[:, :half] ^ signatures[:, half:]


def _list_links(percent: int):
    """Edges (a, b) between sets of each list that may be linked, from rows sorted by list."""

    def compare(table: pa.Table, starts: np.ndarray, seen: set[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys, sizes = (table.column(c).to_numpy() for c in ("set_key", "n"))
        signatures = table.column("signature").to_pylist()
        # Near copies meet on many lists; equal lists are compared once in a task.
        lists = np.add.reduceat(mix(keys.view(np.uint64)), starts).tolist()
        for name, a, b in zip(lists, starts.tolist(), [*starts[1:].tolist(), len(keys)]):
            if b - a > 1 and name not in seen:
                seen.add(name)
                roots = possibly_linked(sizes[a:b], signatures[a:b], percent)
                linked = np.flatnonzero(roots != np.arange(b - a))
                yield keys[a + linked], keys[a + roots[linked]]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        rest = None
        for batch in chain(batches, [None]):
            table = rest if batch is None else pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            if table is None or not table.num_rows:
                continue
            ids = np.stack([table.column(c).to_numpy() for c in ("gram", "part_a", "part_b")])
            starts = np.flatnonzero(np.concatenate([[True], (ids[:, 1:] != ids[:, :-1]).any(axis=0)]))
            if batch is not None:  # the last list may go on
                rest = table.slice(starts[-1])
                table, starts = table.slice(0, starts[-1]), starts[:-1]
            if len(starts):
                edges = [*compare(table, starts, seen)]
                if edges:
                    yield pa.RecordBatch.from_arrays([np.concatenate(side) for side in zip(*edges)], names=["a", "b"])

    return run


def _linked(percent: int):
    """Exact comparison inside each block: rows (a, b), where b stands for the linked sets that a belongs to."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, ["family", "part_a", "part_b"]):
            keys = block.column("set_key").to_numpy()
            grams = block.column("grams").combine_chunks()
            sizes = np.diff(grams.offsets.to_numpy())
            roots = linked_sets(grams.flatten().to_numpy(), sizes, percent)
            linked = roots != np.arange(len(roots))
            if linked.any():
                yield pa.RecordBatch.from_arrays([keys[linked], keys[roots[linked]]], names=["a", "b"])

    return run


def linked_sets(members: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set a place of a set that it is linked with, directly or through others; equal for all of these.

    members holds the sets end to end. A set is compared, over the inverted lists of its
    members, with all sets not reached yet; each set is the one compared once.
    """
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    _, member = np.unique(members, return_inverse=True)
    order = np.argsort(member, kind="stable")
    lists = owner[order]
    list_starts = np.searchsorted(member[order], np.arange(member.max() + 2 if len(member) else 1))
    set_starts = np.concatenate([[0], np.cumsum(sizes)])
    root = np.full(n, -1)
    for first in range(n):
        if root[first] >= 0:
            continue
        root[first], waiting = first, [first]
        while waiting:
            i = waiting.pop()
            own = member[set_starts[i] : set_starts[i + 1]]
            begins, lengths = list_starts[own], list_starts[own + 1] - list_starts[own]
            places = np.repeat(begins - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
            both = np.bincount(lists[places], minlength=n)
            found = np.flatnonzero((root < 0) & (100 * both >= percent * (sizes[i] + sizes - both)))
            root[found] = first
            waiting.extend(found.tolist())
    return root


def jaccard_components(documents: DataFrame, *, words: int = 4, percent: int = 85) -> DataFrame:
    """One row for each row of documents (doc_id, text): doc_id, n_shingles, component_id.

    Two documents are linked when their sets of distinct runs of `words` words have a
    Jaccard similarity of at least `percent` hundredths. Words are separated by ASCII
    white space, A-Z count as lower case; a text with fewer words is one run. component_id
    is the smallest doc_id that links lead to, the document's own included. A null or
    blank text has no runs and is linked with nothing. Repeated rows are kept.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    sets = stored(texts.mapInArrow(_measure(words), "id long, n_shingles long, set_key long, signature binary"), "ngram-sets")
    boundary = light_boundary(percent)
    entries = texts.select("text").mapInArrow(_entries(words, percent, boundary), "gram long, set_key long, spare int")
    shared = entries.repartition("gram").sortWithinPartitions("gram", "set_key").mapInArrow(
        _shared, "gram long, set_key long, spare long, n_sets long"
    )
    own = Window.partitionBy("set_key", "spare")
    kept = stored(
        shared.withColumn("n_shared", F.count("*").over(own))
        .where("spare + n_shared > 0")
        .withColumn("place", F.row_number().over(own.orderBy("n_sets", "gram")))
        .where("place <= spare + n_shared")
        .select("gram", "set_key"),
        "ngram-lists",
    )
    families = connected_components(_candidates(kept, sets, percent))
    links = _compare(texts, sets, families, words, percent)
    # From here on one row stands for all equal sets, until each document gets its set's result.
    firsts = sets.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("id"), F.count("*").alias("_n"))
    grouped = stored(firsts.join(connected_components(links), F.col("set_key") == F.col("node"), "left").select("set_key", "id", "_n", "component"), "ngram-groups")
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    results = grouped.join(smallest, "component", "left").select("set_key", F.coalesce("smallest", "id").alias("component_id"))
    n_sets, n_rows = grouped.agg(F.count("*"), F.coalesce(F.sum("_n"), F.lit(0))).first()
    joins = GroupJoin(grouped.select("set_key", "_n"), key="set_key", groups_bound=n_sets, events_bound=n_rows, salt_columns=("id",))
    rows = sets.select("id", "n_shingles", "set_key")
    found = joins.join(joins.salted_events(rows.where("set_key is not null")), results)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id").unionByName(
        rows.where("set_key is null").select(F.col("id").alias("doc_id"), "n_shingles", F.col("id").alias("component_id"))
    )


def _candidates(kept: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) between sets that share a kept n-gram and may be alike by their signatures."""
    signatures = sets.where("signature is not null").select("set_key", F.col("n_shingles").alias("n"), "signature").dropDuplicates(["set_key"])
    # At most one list in LIST_PART entries is long.
    long = kept.groupBy("gram").agg(F.ceil(F.count("*") / LIST_PART).cast("int").alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("set_key"), parts).cast("int")
    entries = (
        kept.join(long, "gram", "left").join(signatures, "set_key")
        .select("gram", "set_key", "n", "signature", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select("gram", F.least("part", "other").alias("part_a"), F.greatest("part", "other").alias("part_b"), "set_key", "n", "signature")
    )
    keys = ["gram", "part_a", "part_b"]
    return stored(entries.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_list_links(percent), "a long, b long"), "ngram-candidates")


def _compare(texts: DataFrame, sets: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges (a, b) between the sets of each family that are linked."""
    members = sets.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("id"), F.max("n_shingles").alias("n"))
    members = stored(members.join(families, members.set_key == families.node).select("id", "set_key", "n", F.col("component").alias("family")), "families")
    parts = members.groupBy("family").agg(F.ceil(F.sum("n") / FAMILY_PART).cast("int").alias("parts"))
    members = members.join(parts, "family").select("id", "set_key", "family", "parts")
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)
    schema = "set_key long, family long, parts int, grams array<long>"
    grams = texts.join(members, "id").select("text", "set_key", "family", "parts").mapInArrow(_grams(words), schema).dropDuplicates(["set_key"])
    part = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    blocks = (
        grams.withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("family", F.least("part", "other").alias("part_a"), F.greatest("part", "other").alias("part_b"), "set_key", "grams")
    )
    keys = ["family", "part_a", "part_b"]
    return stored(blocks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_linked(percent), "a long, b long"), "ngram-links")


def _grams(n: int):
    """The n-gram set of each text beside the other columns; rows whose text is not the set's own are left out."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("set_key").to_pylist()
            rows, grams = [], []
            for i, found in _ngram_sets(batch.column("text"), n):
                if len(found) and _set_key(found) == keys[i]:
                    rows.append(i)
                    grams.append(found)
            if rows:
                offsets = np.concatenate([[0], np.cumsum([len(g) for g in grams])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(grams).view(np.int64)))
                kept = batch.select(["set_key", "family", "parts"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*kept.columns, lists], names=["set_key", "family", "parts", "grams"])

    return run
