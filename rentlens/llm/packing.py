"""Mixture-controlled packing of documents into fixed training windows.

Texts are tokenised once. The token stream is then dealt to shards by a hash of
the document id, and every shard fills its windows by deficit round-robin over
one queue per source: each round gives a source credit in proportion to its
target share, and the source serves slices of its documents while the credit
lasts. What a source could not serve stays as its deficit for the next window. A shard starts
with the deficits that all shards before it leave behind, which follow from the
shards' token totals alone, so shards are packed independently.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from rentlens._shipping import ship_by_value
from rentlens.llm.bpe import byte_symbols
from rentlens.llm.common import Memo, stored, text_slices, worker_state


class SpacedEncoder:
    """Token ids from a byte-level BPE tokenizer file, remembering frequent words.

    Such a tokenizer treats a single space as the start of the next word, so a
    text can be encoded word by word and each distinct word only once. Texts
    with other white space around a space, or with special tokens, are encoded
    in one piece.
    """

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"] for t in spec["added_tokens"]]
        value = {s: bytes([b]) for b, s in enumerate(byte_symbols())}
        ranks = {
            b"".join(value[c] for c in token): i
            for token, i in spec["model"]["vocab"].items()
            if token not in self.special
        }
        self.fast = tiktoken.Encoding(path, pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.first, self.later = Memo(self._word), Memo(lambda word: self._word(word, " "))

    def _word(self, word: str, space: str = "") -> bytes | None:
        if not word or word[0].isspace() or word[-1].isspace() or any(s in word for s in self.special):
            return None
        return np.array(self.fast.encode_ordinary(space + word), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        first, *rest = text.split(" ")
        later = self.later
        try:
            return self.first[first] + b"".join([later[word] for word in rest])
        except TypeError:
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def _tokeniser(tokenizer_path: str, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_state("encoder " + tokenizer_path, lambda: SpacedEncoder(tokenizer_path))
        for batch in batches:
            for part in text_slices(batch, 2):
                ids = [encoder.encode(t or "") + end for t in part.column(2).to_pylist()]
                narrow = [np.frombuffer(x, "<u4") for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(1),
                        pa.array([len(x) for x in narrow], pa.int64()),
                        pa.array([(x.astype("<u2") if x.max() < 65536 else x).tobytes() for x in narrow], pa.binary()),
                    ],
                    ["id", "source", "n_tokens", "ids"],
                )

    return run


def tokenise(
    docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    """(id, source, n_tokens, ids): ids as 16-bit integers where they fit, else 32-bit, with ``end_id`` last."""
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.col(text_col).cast("string").alias("text"),
    )
    return rows.mapInArrow(_tokeniser(tokenizer_path, end_id), "id long, source string, n_tokens long, ids binary")


def serve(
    queues: dict[str, deque], share: Mapping[str, float], credit: dict[str, float], room: int, cut: int
) -> Iterator[tuple[int, int, int]]:
    """Deficit round-robin: yield (document, start, length) slices in serving order.

    ``queues`` hold (document, start, tokens) per source. A slice has at most
    ``cut`` tokens. A source serves while its credit covers the next slice and
    keeps what is left; a source that has run empty drops out.
    """
    active = sorted(s for s in queues if queues[s])
    while active:
        total = sum(share[s] for s in active)
        part = {s: share[s] / total if total else 1 / len(active) for s in active}
        needed = min((min(cut, queues[s][0][2]) - credit[s]) / max(part[s], 1e-9) for s in active)
        for source in active:
            credit[source] += max(room, needed) * part[source]
            queue = queues[source]
            while queue and credit[source] >= min(cut, queue[0][2]):
                document, start, left = queue.popleft()
                length = min(cut, left)
                credit[source] -= length
                if left > length:
                    queue.appendleft((document, start + length, left - length))
                yield document, start, length
        active = [s for s in active if queues[s]]


def _packer(window: int, cut: int):
    def run(docs: pa.Table, shares: pa.Table) -> pa.Table:
        docs = docs.sort_by([("id", "ascending")])
        ids, sizes = docs.column("id").to_pylist(), docs.column("n_tokens").to_pylist()
        tokens = [
            np.frombuffer(raw, "<u2" if len(raw) == 2 * n else "<u4").astype("<u4")
            for raw, n in zip(docs.column("ids").to_pylist(), sizes)
        ]
        rows = shares.to_pylist()
        share = {r["source"]: r["share"] for r in rows}
        credit = {r["source"]: r["owed"] for r in rows}
        queues: dict[str, deque] = {source: deque() for source in share}
        for k, source in enumerate(docs.column("source").to_pylist()):
            queues[source].append((k, 0, sizes[k]))
        base = rows[0]["shard"] << 32 if rows else 0
        out: dict[str, list] = {c: [] for c in ("id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")}
        sequence = used = 0
        for k, start, length in serve(queues, share, credit, window, cut):
            while length:
                piece = min(length, window - used)
                values = (ids[k], start, piece, tokens[k][start : start + piece].tobytes(), sizes[k], base + sequence, used)
                for column, value in zip(out.values(), values):
                    column.append(value)
                start, length, used = start + piece, length - piece, used + piece
                if used == window:
                    sequence, used = sequence + 1, 0
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.table([pa.array(v, t) for v, t in zip(out.values(), kinds)], names=list(out))

    return run


def _with_total_before(parts: DataFrame, name: str, *by: str) -> DataFrame:
    """``parts`` with the sum of ``n`` over all smaller shards, added up within
    and then over blocks of shards so that no task has to see every shard."""
    parts = parts.withColumn("block", F.floor(F.col("shard") / 4096))
    earlier = Window.unboundedPreceding, -1
    inside = Window.partitionBy(*by, "block").orderBy("shard").rowsBetween(*earlier)
    blocks = parts.groupBy(*by, "block").agg(F.sum("n").alias("n"))
    across = F.sum("n").over(Window.partitionBy(*by).orderBy("block").rowsBetween(*earlier))
    blocks = blocks.select(*by, "block", F.coalesce(across, F.lit(0)).alias("blocks_before"))
    return parts.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(blocks, [*by, "block"]).select(
        *parts.columns, (F.col("inside") + F.col("blocks_before")).cast("double").alias(name)
    )


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    mixture: Mapping[str, float] | None = None,
    shard_tokens: int = 1_000_000,
    cut: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per piece: (id, start, length, ids, doc_tokens, sequence_id, offset).

    Every token of every document, and its ``end_id``, lies in exactly one
    piece; ``ids`` holds the piece as little-endian unsigned 32-bit integers.
    Only the last window of a shard of about ``shard_tokens`` tokens can be
    short. ``mixture`` gives the sources' target weights; sources it leaves out
    weigh nothing and are served when the others have run dry. By default each
    source's target is its share of all tokens. NULL and empty texts are packed
    as their ``end_id`` alone, NULL sources form one queue, repeated rows are
    packed as often as they occur, and an empty table gives no pieces.
    """
    tokens = stored(tokenise(docs, tokenizer_path, end_id, id_col, text_col, source_col), "packing", "zstd")
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    shards = max(1, -(-total // shard_tokens))
    sharded = tokens.withColumn("shard", F.pmod(F.xxhash64("id", "n_tokens"), F.lit(shards)))
    parts = stored(sharded.groupBy("shard", "source").agg(F.sum("n_tokens").alias("n")), "packing")
    target = parts.groupBy("source").agg(F.sum("n").alias("weight"))
    if mixture is not None:
        weights = F.create_map(*(F.lit(x) for pair in mixture.items() for x in pair)) if mixture else F.lit(None)
        target = target.select(
            "source", (F.coalesce(weights[F.col("source")], F.lit(0.0)) if mixture else F.lit(0.0)).alias("weight")
        )
    norm = target.agg(F.sum("weight").alias("norm"))
    target = target.join(F.broadcast(norm)).select(
        "source", F.when(F.col("norm") > 0, F.col("weight") / F.col("norm")).otherwise(0.0).cast("double").alias("share")
    )
    lines = _with_total_before(parts.groupBy("shard").agg(F.sum("n").alias("n")), "all_before")
    shares = (
        _with_total_before(parts, "own_before", "source")
        .join(lines.select("shard", "all_before"), "shard")
        .join(target, "source")
        .withColumn("owed", F.col("share") * F.col("all_before") - F.col("own_before"))
        .select("shard", "source", "share", "owed")
    )
    return (
        sharded.groupBy("shard")
        .cogroup(shares.groupBy("shard"))
        .applyInArrow(
            _packer(window, cut),
            "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
        )
    )


ship_by_value(__name__)
