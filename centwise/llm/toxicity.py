"""Toxicity by nearest labelled examples: exact TF-IDF cosine over block-max inverted lists.

A text is described by those terms (words and the first letters of words) that occur more
often in toxic than in other labelled examples, by a clear margin. Its nearest examples
vote, weighted by their cosine. Examples are sorted so that similar ones share a block;
each list knows the largest weight of every block, so a search reads blocks in the order of
what they can offer at most and stops when no other block can hold a nearer example.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centwise.llm.tables import stored
from centwise.llm.words import Chunk, chunks, mix

_PREFIX = 5
_BLOCK = 64


def _terms(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the chunk's terms, and the text of each."""
    texts = chunk.text_of_word
    longer = np.flatnonzero(chunk.ends - chunk.starts > _PREFIX)
    prefixes = mix(chunk.word_hashes(_PREFIX)[longer])
    return np.concatenate([chunk.word_hashes(), prefixes]), np.concatenate([texts, texts[longer]])


class Vocabulary:
    """The chosen terms, and how often they occur in the texts of a chunk."""

    def __init__(self, terms: np.ndarray) -> None:
        self.terms = np.sort(terms.astype(np.uint64))
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[(self.terms & np.uint64(0xFFFF)).astype(np.int64)] = True

    def counts(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows (text, term, count), sorted."""
        hashes, texts = _terms(chunk)
        some = np.flatnonzero(self.maybe[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        hashes, texts = hashes[some], texts[some]
        at = np.minimum(np.searchsorted(self.terms, hashes), max(0, len(self.terms) - 1))
        found = self.terms[at] == hashes if len(self.terms) else np.zeros(len(at), bool)
        pairs, n = np.unique(texts[found] * len(self.terms) + at[found], return_counts=True)
        return pairs // max(1, len(self.terms)), pairs % max(1, len(self.terms)), n


@dataclass
class ToxicityIndex:
    """Labelled examples as unit vectors in inverted lists with block maxima."""

    vocabulary: Vocabulary
    idf: np.ndarray
    ids: np.ndarray  # of the examples that have terms
    toxic: np.ndarray
    examples: np.ndarray  # the inverted lists end to end: places of examples, by term
    weights: np.ndarray  # the term's weight in each of them
    begins: np.ndarray  # by term and block, where the block begins in these; a last column ends the last block
    most: np.ndarray  # largest weight by term and block
    rate: float  # toxic share of all examples
    rate_without_terms: float

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of largest cosine with a unit vector, nearest first, and their cosines.

        Blocks are read most promising first, twice as many each time.
        """
        bounds = weights @ self.most[terms] * (1 + 1e-9)  # never below a sum in another order
        blocks = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]
        places, cosines = np.zeros(0, np.int64), np.zeros(0)
        begins, done, step = self.begins[terms], 0, 8
        while done < len(blocks) and (len(places) < k or bounds[blocks[done]] >= cosines[k - 1]):
            part = blocks[done : done + step]
            starts = begins[:, part]
            sizes = (begins[:, part + 1] - starts).ravel()
            at = np.repeat(starts.ravel() - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            near = np.bincount(self.examples[at], np.repeat(np.repeat(weights, len(part)), sizes) * self.weights[at])
            found = np.flatnonzero(near)
            if len(found) > k:
                found = found[near[found] >= np.partition(near[found], -k)[-k]]
            places, cosines = np.concatenate([places, found]), np.concatenate([cosines, near[found]])
            order = np.lexsort((places, -cosines))[:k]
            places, cosines = places[order], cosines[order]
            done, step = done + step, 2 * step
        return places, cosines


def _vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(counts) * idf
    return weights / np.linalg.norm(weights)


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each term of a batch how many toxic and other texts have it."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for chunk in chunks(batch.column("text"), chunk_bytes=1 << 22):
            hashes, texts = _terms(chunk)
            order = np.lexsort((texts, hashes))
            hashes, texts = hashes[order], texts[order]
            first = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])])[: len(hashes)]
            hashes, is_toxic = hashes[first], toxic[chunk.first + texts[first]] == 1
            terms, starts, n = np.unique(hashes, return_index=True, return_counts=True)
            n_toxic = np.diff(np.concatenate([[0], np.cumsum(is_toxic)])[np.append(starts, len(hashes))])
            yield pa.RecordBatch.from_arrays([terms.view(np.int64), n_toxic.astype(np.int64), n], names=["term", "n_toxic", "n"])


def _document_counts(vocabulary: Vocabulary):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(vocabulary.terms), np.int64)
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                n += np.bincount(vocabulary.counts(chunk)[1], minlength=len(n))
        yield pa.RecordBatch.from_arrays([np.arange(len(n)), n], names=["term", "n"])

    return run


def _example_terms(vocabulary: Vocabulary):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                text, term, n = vocabulary.counts(chunk)
                own = np.split(np.stack([term, n], axis=1), np.searchsorted(text, np.arange(1, chunk.n_texts)))
                part = batch.select(["doc_id", "toxic"]).slice(chunk.first, chunk.n_texts)
                lists = pa.array([o.ravel().tolist() for o in own], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=["doc_id", "toxic", "terms"])

    return run


def learn_toxicity(documents: DataFrame, labels: DataFrame, *, max_examples: int = 20_000, margin: float = 4.0) -> ToxicityIndex:
    """An index of the documents (doc_id, text) that labels (doc_id, toxic: 1 or 0) name, with term statistics from all documents.

    About max_examples are drawn from labels by a hash. Every term counts that more toxic than
    other examples hold, and whose number of toxic examples lies more than `margin` standard
    deviations above the number expected if labels were dealt at random. Rows whose
    label is null teach nothing; a repeated label counts as often as it occurs.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    labels = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < min(1.0, max_examples / max(1, labels.count())) * (1 << 30))
    examples = stored(documents.join(F.broadcast(drawn), "doc_id"), "toxicity-examples")
    by_label = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    n, share = sum(by_label.values()), by_label.get(1, 0) / max(1, sum(by_label.values()))
    counted = examples.select("text", "toxic").mapInArrow(_term_counts, "term long, n_toxic long, n long").groupBy("term").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n").alias("n"))
    excess = (F.col("n_toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
    vocabulary = Vocabulary(np.array([r.term for r in counted.where((excess > margin) & (2 * F.col("n_toxic") > F.col("n"))).select("term").collect()], np.int64).view(np.uint64))
    found = documents.select("text").mapInArrow(_document_counts(vocabulary), "term long, n long")
    have = np.zeros(len(vocabulary.terms))
    for row in found.groupBy("term").sum("n").collect():
        have[row[0]] = row[1]
    idf = np.log1p(documents.count() / np.maximum(have, 1))
    rows = sorted(examples.mapInArrow(_example_terms(vocabulary), "doc_id long, toxic int, terms array<long>").collect(), key=lambda r: (r.doc_id, r.toxic, r.terms))
    return _index(vocabulary, idf, rows, share if n else 0.0)


def _index(vocabulary: Vocabulary, idf: np.ndarray, rows: list, rate: float) -> ToxicityIndex:
    without = [r.toxic for r in rows if not r.terms]
    vectors = []
    for r in rows:
        if r.terms:
            pairs = np.array(r.terms).reshape(-1, 2)
            weights = _vector(pairs[:, 1], idf[pairs[:, 0]])
            vectors.append((int(pairs[weights.argmax(), 0]), r, pairs[:, 0], weights))
    vectors.sort(key=lambda v: v[0])
    n_blocks = -(-len(vectors) // _BLOCK)
    example = np.repeat(np.arange(len(vectors)), [len(v[2]) for v in vectors]) if vectors else np.zeros(0, np.int64)
    term = np.concatenate([v[2] for v in vectors]) if vectors else example
    weight = np.concatenate([v[3] for v in vectors]) if vectors else example.astype(float)
    most = np.zeros((len(idf), n_blocks))
    np.maximum.at(most, (term, example // _BLOCK), weight)
    order = np.lexsort((example, term))
    places = term[order] * n_blocks + example[order] // _BLOCK
    begins = np.searchsorted(places, np.arange(len(idf))[:, None] * n_blocks + np.arange(n_blocks + 1))
    ids = np.array([v[1].doc_id for v in vectors], np.int64)
    return ToxicityIndex(vocabulary, idf, ids, np.array([v[1].toxic for v in vectors], float), example[order], weight[order], begins, most, rate, (sum(without) + rate) / (len(without) + 1))


def _score(shared, k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: ToxicityIndex = shared.value
        for batch in batches:
            scores = np.full(batch.num_rows, index.rate_without_terms)
            evidence: list[list[int]] = [[] for _ in range(batch.num_rows)]
            for chunk in chunks(batch.column("toxicity_text")):
                text, term, n = index.vocabulary.counts(chunk)
                edges = np.append(np.flatnonzero(np.diff(text, prepend=-1)), len(text))
                for a, b in zip(edges, edges[1:]):
                    places, cosines = index.nearest(term[a:b], _vector(n[a:b], index.idf[term[a:b]]), k)
                    row = chunk.first + text[a]
                    scores[row] = (cosines @ index.toxic[places] + index.rate) / (cosines.sum() + 1)
                    evidence[row] = index.ids[places[:3]].tolist()
            given = batch.drop_columns(["toxicity_text"])
            yield pa.RecordBatch.from_arrays([*given.columns, scores, pa.array(evidence, pa.list_(pa.int64()))], names=[*given.schema.names, "toxicity", "toxicity_evidence"])

    return run


def score_toxicity(documents: DataFrame, index: ToxicityIndex, *, neighbours: int = 15) -> DataFrame:
    """The rows of documents (text) with toxicity (0 to 1) and toxicity_evidence, the doc_ids of the nearest examples.

    The votes of the nearest examples are joined by one vote for the overall toxic share. A
    text without any chosen term, such as a null or empty one, gets the toxic share of the
    examples without terms, and no evidence. Of equally near examples the one first in the
    index counts, so that reruns agree. Columns with these names are replaced.
    """
    given = documents.drop("toxicity", "toxicity_evidence")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema)
    shared = documents.sparkSession.sparkContext.broadcast(index)
    return given.withColumn("toxicity_text", F.col("text").cast("string")).mapInArrow(_score(shared, neighbours), f"{schema}, toxicity double, toxicity_evidence array<long>")
