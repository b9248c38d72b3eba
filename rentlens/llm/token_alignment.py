"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens. Offsets where both cut part the text
into groups, found by divide and conquer: look for a shared end near the middle of an
interval by bisection, then go on in both halves; an interval without one is a
group. Tokens whose bytes overlap are linked, and the table of all texts' links
tells which tokens of one vocabulary stand for which of the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from rentlens._shipping import ship_by_value
from rentlens.llm.common import Memo, stored, text_slices, worker_state
from rentlens.llm.packing import SpacedEncoder

# Rows of a block's texts and different links after which its links are counted.
_BLOCK_LINKS = 3_000_000


class TwoTokenizers:
    """Encodes texts with a byte-level BPE (first) and a piece model (second).

    Neither vocabulary has a token that goes on after a space, so words parted by
    single spaces are encoded on their own, each distinct one once.
    """

    def __init__(self, first_path: str, second_path: str):
        from sentencepiece import SentencePieceProcessor

        self.first = SpacedEncoder(first_path).fast
        self.second = SentencePieceProcessor(model_file=second_path)
        known = range(self.first.n_vocab)
        self.first_bytes = [self.first.decode_single_token_bytes(i) for i in known]
        pieces = ((i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size()))
        self.second_bytes = [
            bytes([int(piece[3:-1], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in pieces
        ]
        self.first_sizes = np.array([len(b) for b in self.first_bytes])
        self.second_sizes = np.array([len(b) for b in self.second_bytes])
        self.words = Memo(self.encode_piece)

    def encode_piece(self, text: str) -> tuple[bytes, bytes] | None:
        """Both tokenizers' ids, or None if their bytes are not those of the text after a space."""
        first, second = self.first.encode_ordinary(" " + text), self.second.encode(text, num_threads=1)
        whole = (" " + text).encode("utf-8", "replace")
        for ids, table in ((first, self.first_bytes), (second, self.second_bytes)):
            if b"".join([table[i] for i in ids]) != whole:
                return None
        return np.array(first, "<u4").tobytes(), np.array(second, "<u4").tobytes()

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """Both tokenizers' ids of a text; none if one of them changes its bytes."""
        if not text:
            return b"", b""
        words = text.split(" ")
        if any(not w or w[0].isspace() or w[-1].isspace() for w in words):
            return self.encode_piece(text) or (b"", b"")
        known = self.words
        found = [known[word] for word in words]
        if None in found:
            return b"", b""
        return b"".join([first for first, _ in found]), b"".join([second for _, second in found])


def shared_ends(first_ends: np.ndarray, second_ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Places in ``first_ends`` of the ends that ``second_ends`` has too.

    Each interval ``low[i]:high[i]`` of places is searched from its middle outwards,
    by bisection in ``second_ends``, and parted at the first shared end. All
    intervals of one depth are handled together.
    """
    found = [np.empty(0, np.int64)]
    low, high = low[low < high], high[low < high]
    while len(low):
        middle = (low + high) // 2
        cut = np.full(len(low), -1)
        rest, reach = np.arange(len(low)), 0
        while len(rest):
            for side in (-1, 1) if reach else (1,):
                probe = np.minimum(middle[rest] + side * reach, high[rest] - 1)
                end = first_ends[probe]
                hit = second_ends[np.searchsorted(second_ends, end)] == end
                cut[rest[hit]] = probe[hit]
            reach += 1
            rest = rest[(cut[rest] < 0) & (middle[rest] - reach >= low[rest])]
        low, high, cut = low[cut >= 0], high[cut >= 0], cut[cut >= 0]
        found.append(cut)
        low, high = np.concatenate([low, cut + 1]), np.concatenate([cut, high])
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(found))


def group_texts(first: np.ndarray, second: np.ndarray, first_ends: np.ndarray, second_ends: np.ndarray, texts: np.ndarray) -> list[str]:
    """The groups of each text, as in ``12,7|31;5|8,9``: ids of the first tokenizer,
    then those of the second. ``first_ends`` and ``second_ends`` are the places of the
    groups' last tokens, ``texts`` the place of each text's last group."""
    pieces = np.empty(len(first) + len(second), object)
    group_of_first = np.searchsorted(first_ends, np.arange(len(first)))
    group_of_second = np.searchsorted(second_ends, np.arange(len(second)))
    before = np.concatenate([[0], second_ends + 1])[group_of_first]
    place_of_first, place_of_second = np.arange(len(first)) + before, np.arange(len(second)) + first_ends[group_of_second] + 1
    names = worker_state("decimal ids", lambda: {})
    for end in ",|;":
        if end not in names or len(names[end]) <= max(first.max(), second.max()):
            names[end] = np.array([f"{i}{end}" for i in range(int(max(first.max(), second.max())) + 1)], object)
    pieces[place_of_first], pieces[place_of_second] = names[","][first], names[","][second]
    pieces[place_of_first[first_ends]], pieces[place_of_second[second_ends]] = names["|"][first[first_ends]], names[";"][second[second_ends]]
    ends = place_of_second[second_ends[texts]] + 1
    return ["".join(part.tolist())[:-1] for part in np.split(pieces, ends[:-1])]


def _align_slice(codec: TwoTokenizers, texts: list[str | None]) -> tuple[dict[str, list | np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Numbers and groups of every text, then the different links of the texts that
    have any: the number of these for each text, the links, and how often the text has each."""
    coded = [codec.encode(text) for text in texts]
    n_first, n_second = (np.array([len(ids[side]) // 4 for ids in coded]) for side in (0, 1))
    facts = {"n_first": n_first, "n_second": n_second, "n_groups": np.zeros_like(n_first), "n_links": np.zeros_like(n_first)}
    groups, different = np.full(len(texts), "", object), np.zeros_like(n_first)
    filled = np.flatnonzero(n_first)
    if not len(filled):
        return facts | {"groups": groups}, different, np.empty(0, np.int64), np.empty(0, np.int64)
    first, second = (np.frombuffer(b"".join([ids[side] for ids in coded]), "<u4").astype(np.int64) for side in (0, 1))
    first_ends, second_ends = np.cumsum(codec.first_sizes[first]), np.cumsum(codec.second_sizes[second])
    last = np.cumsum(n_first[filled]) - 1
    inner = shared_ends(first_ends, second_ends, np.concatenate([[0], last[:-1] + 1]), last)
    cuts = np.sort(np.concatenate([inner, last]))
    text_groups = np.searchsorted(cuts, last)
    groups[filled] = group_texts(first, second, cuts, np.searchsorted(second_ends, first_ends[cuts]), text_groups)
    facts["n_groups"][filled] = np.diff(text_groups, prepend=-1)
    # between two neighbouring ends of either tokenizer lie the bytes that one pair of tokens shares
    ends = np.sort(np.concatenate([first_ends, second_ends]), kind="stable")
    ends = ends[np.diff(ends, append=-1) != 0]
    pairs = first[np.searchsorted(first_ends, ends)] * len(codec.second_sizes) + second[np.searchsorted(second_ends, ends)]
    n_links = np.diff(np.searchsorted(ends, first_ends[last]), prepend=-1)
    facts["n_links"][filled] = n_links
    n_pairs = len(codec.first_sizes) * len(codec.second_sizes)
    keys, times = np.unique(np.repeat(np.arange(len(filled)), n_links) * n_pairs + pairs, return_counts=True)
    different[filled] = np.bincount(keys // n_pairs, minlength=len(filled))
    return facts | {"groups": groups}, different, keys % n_pairs, times


_TEXT_FIELDS = "id long, n_first long, n_second long, n_groups long, n_links long, groups string"
_ALIGNED = f"block long, {_TEXT_FIELDS}, steps array<int>, times array<int>, pairs array<long>, pair_links array<long>"


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values, kind))


def _align(first_path: str, second_path: str):
    """Align texts in blocks. A text lists its different links as steps between their
    places in the block's sorted table of links, which the block's first row carries."""

    def finish(block: int, parts: list) -> pa.RecordBatch:
        ids = pa.concat_arrays([part[0] for part in parts])
        facts = [np.concatenate([part[1][name] for part in parts]) for name in parts[0][1]]
        different, links, times = (np.concatenate([part[i] for part in parts]) for i in (2, 3, 4))
        pairs, places = np.unique(links, return_inverse=True)
        steps = np.diff(places, prepend=0)
        starts = (np.cumsum(different) - different)[different > 0]
        steps[starts] = places[starts]
        sizes = np.zeros(len(ids), np.int64)
        sizes[0] = len(pairs)
        totals = np.bincount(places, times, len(pairs)).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(ids), block), pa.int64()),
                ids,
                *[pa.array(fact, pa.int64()) for fact in facts[:4]],
                pa.array(facts[4], pa.string()),
                _lists(steps, different, pa.int32()),
                _lists(times, different, pa.int32()),
                _lists(pairs, sizes, pa.int64()),
                _lists(totals, sizes, pa.int64()),
            ],
            [field.split()[0] for field in _ALIGNED.split(", ")],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_state(f"two tokenizers {first_path} {second_path}", lambda: TwoTokenizers(first_path, second_path))
        block, parts, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for part in text_slices(batch, 1, 2_000_000):
                parts.append((part.column(0), *_align_slice(codec, part.column(1).to_pylist())))
                size += part.num_rows + len(parts[-1][3])
                if size >= _BLOCK_LINKS:
                    yield finish(block, parts)
                    block, parts, size = block + 1, [], 0
        if parts:
            yield finish(block, parts)

    return run


def _count_links(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """(id, count_sum, n_best) of a block's texts from the counts of its links."""
    place = pairs["place"].to_numpy()
    counts, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    counts[place], best[place] = pairs["links"].to_numpy(), pairs["best"].to_numpy()
    steps, times = texts["steps"].combine_chunks(), texts["times"].combine_chunks().flatten().to_numpy()
    sizes = steps.value_lengths().to_numpy()
    text = np.repeat(np.arange(len(sizes)), sizes)
    places = np.cumsum(steps.flatten().to_numpy().astype(np.int64))
    # steps start anew in each text
    starts = np.cumsum(sizes) - sizes
    filled = sizes > 0
    offset = np.zeros(len(sizes), np.int64)
    offset[filled] = places[starts[filled]] - steps.flatten().to_numpy()[starts[filled]]
    places -= offset[text]
    sums = [np.zeros(len(sizes), np.int64) for _ in range(2)]
    for total, values in zip(sums, (counts, best)):
        np.add.at(total, text, values[places] * times)
    kept = [name for name in texts.column_names if name not in ("text_block", "steps", "times")]
    return texts.select(kept).append_column("count_sum", pa.array(sums[0])).append_column("n_best", pa.array(sums[1]))


def align_tokenizers(
    docs: DataFrame,
    first_path: str,
    second_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    groups: Column | None = None,
) -> DataFrame:
    """Align a byte-level BPE with a piece model over all texts.

    One row per document: (id, n_first, n_second, n_groups, n_links, groups, count_sum,
    n_best). ``groups`` lists the ids of both tokenizers between their shared cuts.
    A link is a pair of tokens, one of each tokenizer, with bytes in common.
    ``count_sum`` adds up how often all texts link the ids of each link, and ``n_best`` counts the
    links than which no other is more frequent for the second tokenizer's id.

    Texts are encoded after a space. NULL and empty texts have no tokens, nor have
    texts whose bytes a tokenizer changes. Repeated rows are aligned and counted each.
    Very long texts are aligned whole, an empty table gives an empty result, and other
    columns of ``docs`` are not read. ``groups`` may be a column expression over the
    groups, such as a digest, that is stored in their place.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    aligned = rows.mapInArrow(_align(first_path, second_path), _ALIGNED)
    aligned = stored(aligned.withColumn("groups", F.col("groups") if groups is None else groups), "token-alignment", "zstd")
    pairs = aligned.where("size(pairs) > 0").select("block", F.posexplode(F.arrays_zip("pairs", "pair_links")).alias("place", "pair"))
    pairs = pairs.select("block", "place", "pair.pairs", "pair.pair_links")
    links = pairs.groupBy("pairs").agg(F.sum("pair_links").alias("links"))
    n_second = _vocabulary_size(second_path)
    second = F.pmod("pairs", F.lit(n_second))
    # one row for each id of the second tokenizer at most
    highest = F.broadcast(links.groupBy(second.alias("second")).agg(F.max("links").alias("highest")))
    ranked = links.join(highest, second == highest["second"]).select("pairs", "links", (F.col("links") == F.col("highest")).cast("long").alias("best"))
    known = pairs.join(ranked, "pairs").select("block", "place", "links", "best")
    texts = aligned.drop("pairs", "pair_links").withColumnRenamed("block", "text_block")
    fields = _TEXT_FIELDS.replace("groups string", f"groups {aligned.schema['groups'].dataType.simpleString()}")
    return texts.groupBy("text_block").cogroup(known.groupBy("block")).applyInArrow(_count_links, f"{fields}, count_sum long, n_best long")


def _vocabulary_size(path: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path).get_piece_size()


ship_by_value(__name__)
