"""Chat formatting as prefix trees: turns that conversations share are written once.

Conversations sorted by their turns are the depth-first order of the tree of their common
beginnings. A task walks through them and writes for each conversation only the tokens of
the turns that it does not share with the one before. They are packed into training
sequences of bounded length; as attention does not reach from one sequence into another, a
new sequence starts with whole conversations again.

Every turn of a conversation is given by its interval of tokens in the sequence and by the
position of its first token. A token attends to the intervals of the turns above its own
and to the earlier tokens of its own turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centwise.llm.byte_bpe import SPLIT_PATTERN
from centwise.llm.tables import runs

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
SEGMENT = "struct<first:int,last:int,position:int,text_first:int,text_last:int,learned:boolean>"
PACKED = f"conv_id long, pack long, place int, token_ids binary, segments array<{SEGMENT}>"


def escape(text: str) -> str:
    """Put a backslash into everything that could be read as a control string: <| becomes <\\|, <\\| becomes <\\\\|."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class ChatCoder:
    """Turns as tokens of a vocabulary, whose two next ids are the control strings."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.start = max(ranks.values()) + 1
        self.end = self.start + 1
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={START: self.start, END: self.end})

    def turn(self, role: str, text: str) -> tuple[list[int], int, int]:
        """The turn's tokens, and from where to where among them its text lies."""
        head = [self.start, *self.encoding.encode_ordinary(_escape_role(role) + "\n")]
        body = self.encoding.encode_ordinary(escape(text))
        return [*head, *body, self.end, *self.encoding.encode_ordinary("\n")], len(head), len(head) + len(body)

    def text(self, ids: np.ndarray) -> str:
        return self.encoding.decode_bytes(ids.tolist()).decode()


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    role, _, text = formatted.removeprefix(START).removesuffix(END + "\n").partition("\n")
    return _unescape_role(role), unescape(text)


def _pack(ranks, max_tokens: int, max_conversations: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ChatCoder(ranks.value)
        pack = TaskContext.get().partitionId() << 32
        before: list[tuple[str, str]] = []
        path: list[dict] = []
        size = place = 0
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
                turns = [(t["role"] or "", t["text"] or "") for t in turns]
                if size >= max_tokens or place >= max_conversations:
                    pack, before, path, size, place = pack + 1, [], [], 0, 0
                shared = next((i for i, (a, b) in enumerate(zip(before, turns)) if a != b), min(len(before), len(turns)))
                path, ids = path[:shared], []
                for role, text in turns[shared:]:
                    tokens, text_first, text_last = coder.turn(role, text)
                    first = size + len(ids)
                    position = path[-1]["position"] + path[-1]["last"] - path[-1]["first"] if path else 0
                    path.append({"first": first, "last": first + len(tokens), "position": position, "text_first": first + text_first, "text_last": first + text_last, "learned": role == LEARNED_ROLE})
                    ids += tokens
                rows.append((conv_id, pack, place, np.array(ids, "<u4").tobytes(), list(path)))
                before, size, place = turns, size + len(ids), place + 1
            if rows:
                types = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.struct([(k, pa.int32()) for k in ("first", "last", "position", "text_first", "text_last")] + [("learned", pa.bool_())]))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["conv_id", "pack", "place", "token_ids", "segments"])

    return run


def pack_conversations(conversations: DataFrame, ranks: dict[bytes, int], *, max_tokens: int = 1 << 20, max_conversations: int = 10_000) -> DataFrame:
    """Training sequences from conversations (conv_id, turn, role, text).

    One row for each conversation: the sequence (pack) and its place there, token_ids (the
    tokens it adds, as little-endian unsigned 32-bit integers; none if it repeats another
    conversation) and segments, one for each of its turns: tokens first to last - 1 of the
    sequence, the position id of the first, where the text lies, and whether it is learned
    (assistant turns). The tokens of a sequence are those of its rows by place, end to end.
    A sequence is closed after the conversation that takes it over one of the limits.

    Turns are ordered by turn, null first, then role and text; repeated rows are turns of
    their own. A null role or text counts as empty, and rows without conv_id are one conversation.
    """
    turn = F.struct("turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    filled = lambda t, c: F.coalesce(t[c], F.lit(""))
    keyed = whole.withColumn("keys", F.transform("turns", lambda t: F.xxhash64(filled(t, "role"), filled(t, "text"))))
    ordered = keyed.repartitionByRange("keys", "conv_id").sortWithinPartitions("keys", "conv_id")
    shared = conversations.sparkSession.sparkContext.broadcast(ranks)
    return ordered.select("conv_id", "turns").mapInArrow(_pack(shared, max_tokens, max_conversations), PACKED)


def _unpack(ranks):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ChatCoder(ranks.value)
        for rows in runs(batches, ["pack"]):
            ids = np.frombuffer(b"".join(rows.column("token_ids").to_pylist()), "<u4")
            out = []
            for conv_id, segments in zip(rows.column("conv_id").to_pylist(), rows.column("segments").to_pylist()):
                formatted = [coder.text(ids[s["first"] : s["last"]]) for s in segments]
                learned = [unescape(coder.text(ids[s["text_first"] : s["text_last"]])) for s in segments if s["learned"]]
                turns = [dict(zip(("role", "text"), read_turn(f))) for f in formatted]
                out.append((conv_id, turns, "".join(learned), "".join(formatted)))
            types = [pa.int64(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=["conv_id", "turns", "learned", "formatted"])

    return run


def unpack_conversations(packed: DataFrame, ranks: dict[bytes, int], *, in_order: bool = False) -> DataFrame:
    """The conversations of packed sequences again: conv_id, turns (role, text), learned (all text under the loss mask) and formatted.

    in_order says that packed comes straight from pack_conversations, so that each sequence
    is read back in the task that packed it; rows read from files have to be brought together first.
    """
    shared = packed.sparkSession.sparkContext.broadcast(ranks)
    ordered = packed if in_order else packed.repartition("pack").sortWithinPartitions("pack", "place")
    schema = "conv_id long, turns array<struct<role:string,text:string>>, learned string, formatted string"
    return ordered.mapInArrow(_unpack(shared), schema)
