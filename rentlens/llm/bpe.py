"""BPE encoding and decoding with a priority queue of merge ranks.

Reads the vocabulary, merges and word-end suffix of a tokenizer file and
reproduces its normalisation: canonical composition, lower case, and white space
that only separates words. Each distinct word is merged once per worker.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from rentlens._shipping import ship_by_value
from rentlens.llm.common import Memo, text_slices, worker_state


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder of one tokenizer file whose words end in a suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.ranks = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[self.vocab[left], self.vocab[right]] = rank, self.vocab[left + right]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.symbols = byte_symbols()
        self.strings = {i: s.encode() for s, i in [*self.vocab.items(), *self.special.items()]}
        self.word_ids = Memo(self.merge)
        self.pieces = Memo(self.encode_piece)

    def merge(self, word: str) -> tuple[int, ...]:
        """Ids of one word: always apply the merge of lowest rank, leftmost first.

        The symbols form a doubly linked list. Merged neighbours leave old
        entries in the queue; an entry is skipped when its two symbols are no
        longer the ones it was made for.
        """
        letters = [self.symbols[b] for b in word.encode("utf-8", "surrogatepass")]
        letters[-1] += self.suffix
        ids = [self.vocab[x] for x in letters]
        ranks = self.ranks
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        queue = [(*ranks[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in ranks]
        heapq.heapify(queue)
        while queue:
            _, merged, i, (left, right) = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if (pair := (merged, ids[k])) in ranks:
                    heapq.heappush(queue, (*ranks[pair], i, pair))
            h = before[i]
            if h >= 0 and (pair := (ids[h], merged)) in ranks:
                heapq.heappush(queue, (*ranks[pair], h, pair))
        return tuple(i for i in ids if i >= 0)

    def encode_text(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            part = unicodedata.normalize("NFC", part)
            part = "".join(map(str.lower, part)) if "Σ" in part else part.lower()
            for word in self.words.findall(part):
                ids += self.word_ids[word]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of ``ids``, one space between them."""
        return b" ".join([self.strings[i] for i in ids]).decode("utf-8")

    def encode_piece(self, piece: str) -> tuple[bytes, bytes]:
        ids = self.encode_text(piece)
        return np.array(ids, "<u4").tobytes(), b"".join([b" " + self.strings[i] for i in ids])

    def encode_and_decode(self, text: str) -> tuple[bytes, bytes]:
        """Ids as little-endian unsigned 32-bit integers, and their decoded text in UTF-8."""
        found = [self.pieces[piece] for piece in text.split(" ")]
        return b"".join([i for i, _ in found]), b"".join([d for _, d in found])[1:]


def _round_trip(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_state("bpe " + path, lambda: WordBpe(path))
        for batch in batches:
            for part in text_slices(batch, 1):
                pairs = [codec.encode_and_decode(t or "") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([i for i, _ in pairs], pa.binary()),
                        pa.array([d.decode() for _, d in pairs], pa.string()),
                    ],
                    ["id", "ids", "decoded"],
                )

    return run


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: (id, ids, decoded).

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers and
    ``decoded`` their vocabulary strings joined by spaces. NULL, empty and blank
    texts have no ids and an empty decoded text. Repeated rows are encoded each.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_round_trip(tokenizer_path), "id long, ids binary, decoded string")


ship_by_value(__name__)
