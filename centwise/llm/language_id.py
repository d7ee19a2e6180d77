"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language has a raw
dictionary of example texts; a text is compressed with every dictionary, in blocks so that
long texts profit all the way, and gets the language with the smallest result. Where the
runner-up comes too close, the answer is not to be relied on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: No language: the text has no letters.
UNDETERMINED = "und"
_BLOCK = 4096
#: Lower levels miss the short matches that tell languages apart.
_LEVEL = 7


def language_examples(documents: DataFrame, *, texts: int = 1000, characters: int = 400) -> dict[str, bytes]:
    """A dictionary for each language of documents (doc_id, text, lang): pieces of about `texts` random texts.

    The sample is bounded by texts * characters for each language and drawn by hashes of
    doc_id, so that it is the same in every run. The pieces come from anywhere in the texts,
    since many texts may open with the same header. Rows without lang or text teach nothing.
    """
    known = documents.where("lang is not null and length(trim(text)) > 0")
    shares = {row.lang: min(1.0, texts / row["count"]) for row in known.groupBy("lang").count().collect()}
    if not shares:
        return {}
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    start = 1 + F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.length("text") - characters, F.lit(0)) + 1)
    rows = drawn.select("lang", "doc_id", F.substring("text", start.cast("int"), F.lit(characters)).alias("text")).collect()
    rows.sort(key=lambda r: (r.lang, r.doc_id is None, r.doc_id or 0, r.text))
    return {lang: "\n".join(r.text.lower() for r in rows if r.lang == lang).encode() for lang in sorted(shares)}


class _Compressor:
    def __init__(self, examples: dict[str, bytes]) -> None:
        self.languages = sorted(examples)
        self.by_language = []
        for lang in self.languages:
            data = zstandard.ZstdCompressionDict(examples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=_LEVEL)
            self.by_language.append(zstandard.ZstdCompressor(level=_LEVEL, dict_data=data, write_content_size=False))

    def sizes(self, text: bytes) -> np.ndarray:
        blocks = [text[i : i + _BLOCK] for i in range(0, len(text), _BLOCK)]
        return np.array([sum(len(c.compress(b)) for b in blocks) for c in self.by_language])


def _identify(examples: dict[str, bytes], min_margin: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = _Compressor(examples)
        for batch in batches:
            found = []
            for text in batch.column("identified_text"):
                text = text.as_py() or ""
                if not compressor.languages or not any(map(str.isalpha, text)):
                    found.append((UNDETERMINED, 0.0, False))
                    continue
                sizes = compressor.sizes(text.lower().encode())
                best = int(sizes.argmin())
                others = np.delete(sizes, best)
                margin = (others.min() - sizes[best]) / sizes[best] if len(others) else 1.0
                score = 1 / np.exp((sizes[best] - sizes) / 4).sum()
                found.append((compressor.languages[best], float(score), bool(margin >= min_margin)))
            given = batch.drop_columns(["identified_text"])
            lang, score, reliable = ([f[k] for f in found] for k in range(3))
            yield pa.RecordBatch.from_arrays(
                [*given.columns, pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(reliable, pa.bool_())],
                names=[*given.schema.names, "lang_pred", "lang_score", "lang_reliable"],
            )

    return run


def identify_languages(documents: DataFrame, examples: dict[str, bytes], *, min_margin: float = 0.002) -> DataFrame:
    """The rows of documents with lang_pred, lang_score (0 to 1) and lang_reliable.

    lang_reliable is false when the second language's result is less than the share
    min_margin larger than the best. A text that is null or has no letter is 'und' with
    score 0 and not reliable. Columns of documents with these names are replaced.
    """
    given = documents.drop("lang_pred", "lang_score", "lang_reliable")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema)
    return given.withColumn("identified_text", F.col("text").cast("string")).mapInArrow(
        _identify(examples, min_margin), f"{schema}, lang_pred string, lang_score double, lang_reliable boolean"
    )
