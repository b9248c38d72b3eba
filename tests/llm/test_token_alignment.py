"""Token alignment against a plain loop over every byte, with the libraries' own ids."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from rentlens.llm.bpe import byte_symbols
from rentlens.llm.token_alignment import align_tokenizers


def plain_alignment(texts, first_path, second_path):
    """(n_first, n_second, n_groups, n_links, groups, count_sum, n_best) of each text."""
    first, second = Tokenizer.from_file(first_path), sentencepiece.SentencePieceProcessor(model_file=second_path)
    first.encode_special_tokens = True
    value = {s: b for b, s in enumerate(byte_symbols())}
    aligned = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(value[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            aligned.append(([], []))
            continue
        a_of_byte = [n for n, t in enumerate(a_bytes) for _ in t]
        b_of_byte = [n for n, t in enumerate(b_bytes) for _ in t]
        links = [(a[x], b[y]) for x, y in sorted(set(zip(a_of_byte, b_of_byte)))]
        groups, start = [], 0
        for at in range(1, len(a_of_byte) + 1):
            if at == len(a_of_byte) or (a_of_byte[at] != a_of_byte[at - 1] and b_of_byte[at] != b_of_byte[at - 1]):
                own = [[ids[n] for n in sorted(set(of_byte[start:at]))] for ids, of_byte in ((a, a_of_byte), (b, b_of_byte))]
                groups.append(own)
                start = at
        aligned.append((links, groups))
    counts = Counter(link for links, _ in aligned for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for links, groups in aligned:
        yield (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
            ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups),
            sum(counts[link] for link in links),
            sum(counts[link] == highest[link[1]] for link in links),
        )


@pytest.fixture(scope="module")
def paths(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model")


def test_alignment_matches_a_loop_over_bytes(spark, docs, paths):
    odd = ["a  b", " a", "a ", "a\n b", "don't <s> </s>", "a▁b", "\x00", "日本語テスト 🙂🙃🙂", "xyzzy" * 500, "\t", "ＡＢ　Ｃ", "1234567 89"]
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    rows += [(100 + i, t) for i, t in enumerate(odd)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, block int").repartition(3)
    found = align_tokenizers(table, *paths).collect()
    expected = [(i, *facts) for (i, _), facts in zip(rows, plain_alignment([t for _, t in rows], *paths))]
    columns = ("id", "n_first", "n_second", "n_groups", "n_links", "groups", "count_sum", "n_best")
    assert sorted((tuple(r[c] for c in columns) for r in found), key=repr) == sorted(expected, key=repr)


def test_tables_without_tokens(spark, docs, paths):
    assert align_tokenizers(docs.limit(0), *paths).isEmpty()
    only = align_tokenizers(docs.where("doc_id IN (3, 4)"), *paths).collect()
    assert [(r.n_links, r.groups, r.count_sum, r.n_best) for r in only] == 2 * [(0, "", 0, 0)]
