import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from rentlens.llm import components, embedding_dedup, exact_dedup, simhash, substring_dedup


def roots(nodes, links):
    """Smallest reachable node of every node, by brute force."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            if low[a] != m or low[b] != m:
                low[a] = low[b] = m
                changed = True
    return low


def test_exact_duplicates_of_odd_rows(docs):
    for keep, first in (("largest", 2), ("smallest", 1)):
        rows = exact_dedup.exact_duplicates(docs, keep=keep).collect()
        assert len(rows) == 10
        found = {r.id: r for r in rows}
        assert (found[1].keep_id, found[1].group_size, found[2].group_size) == (first, 3, 3)
        assert found[3].keep_id == found[4].keep_id == (4 if keep == "largest" else 3)
        assert found[5].group_size == 1 and found[None].kept
        assert bytes(found[8].digest) == hashlib.sha256(b"one").digest()
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_runs_merge_over_many_partitions(spark):
    rng = random.Random(3)
    rows = [(i, f"text {rng.choice([0, 0, 0, rng.randrange(300)])}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(30)
    groups = {}
    for i, text in rows:
        groups.setdefault(text, []).append(i)
    for row in exact_dedup.exact_duplicates(docs, fan_in=3).collect():
        own = groups[rows[row.id][1]]
        assert (row.keep_id, row.group_size) == (max(own), len(own))


def test_merged_runs_are_sorted_and_share_no_text(spark):
    docs = spark.createDataFrame([(i if i % 5 else None, f"text {i % 300}") for i in range(1500)], "doc_id long, text string").repartition(12)
    merged = exact_dedup.merge_runs(exact_dedup.text_digests(docs), fan_in=3)
    rows = merged.select("*", F.spark_partition_id().alias("part")).collect()
    assert len(rows) == len({bytes(r.digest) for r in rows}) == 300 and sum(r.copies for r in rows) == 1500
    assert len({r.part for r in rows}) > 1
    for part in {r.part for r in rows}:
        own = [bytes(r.digest) for r in rows if r.part == part]
        # a task may hold several ranges, each of them sorted
        assert sum(a > b for a, b in zip(own, own[1:])) < 12


def test_sorted_rows_merge_across_batches():
    names = ["run", "digest", "n_bytes", "smallest_id", "largest_id", "copies"]

    def batch(*rows):
        types = [pa.int64(), pa.binary(), *[pa.int64()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    parts = [batch((0, b"a", 1, None, None, 1), (0, b"b", 1, 4, 4, 1)), batch((0, b"b", 1, 2, 9, 3)), batch((0, b"b", 1, 3, 3, 1), (1, b"b", 1, 8, 8, 1))]
    found = [tuple(r.values()) for b in exact_dedup.merge_sorted(iter(parts)) for r in b.to_pylist()]
    assert found == [(0, b"a", 1, None, None, 1), (0, b"b", 1, 2, 9, 5), (1, b"b", 1, 8, 8, 1)]


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)] + [(7, 7), (7, 8)]
    found = components.connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long"))
    expected = roots({n for link in links for n in link}, links)
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in found.collect()} == {n: expected[n] for n in linked}


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_of_odd_rows(docs):
    rows = simhash.near_duplicates(docs).collect()
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    assert len(rows) == 10
    assert all(r.bits % (1 << 64) == plain_fingerprint(texts[r.id]) for r in rows)
    found = {r.id: r.component_id for r in rows}
    assert found[2] == 1 and found[3] == found[4] == found[5] == 3 and found[None] is None
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_gray_index_links_what_brute_force_links(spark):
    rng = random.Random(11)
    centres = [rng.getrandbits(64) for _ in range(40)]
    codes = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for c in centres for _ in range(25)}
    codes |= {centres[0] ^ (1 << b) ^ (1 << c) for b in range(40) for c in range(b)}
    signed = sorted(c - (1 << 64) if c >> 63 else c for c in codes)
    links = simhash.near_fingerprints(spark.createDataFrame([(c,) for c in signed], "bits long"), 3).collect()
    values = np.array(signed, np.int64).view(np.uint64)
    near = [(signed[i], signed[j]) for i in range(len(values)) for j in np.flatnonzero(np.bitwise_count(values[i] ^ values) <= 3)]
    assert roots(signed, [(r.a, r.b) for r in links]) == roots(signed, near)
    assert all(((r.a ^ r.b) % (1 << 64)).bit_count() for r in links)


def test_every_bucket_is_searched_through_the_index(monkeypatch):
    held = []

    class Recorded(simhash.GrayIndex):
        def search(self, first, last, limit):
            held.extend(self.codes[first:last].tolist())
            return super().search(first, last, limit)

    monkeypatch.setattr(simhash, "GrayIndex", Recorded)
    codes = [0, 1, 255, 2**40, 2**41, 2**63 - 1]
    rows = pa.RecordBatch.from_arrays([pa.array(codes), pa.array([5, 5, 5, 6, 6, 7])], ["bits", "key"])
    links = {(r["a"], r["b"]) for b in simhash._bucket_links(3)(iter([rows])) for r in b.to_pylist()}
    assert sorted(held) == codes[:5] and {frozenset(x) for x in links} == {frozenset((0, 1)), frozenset((2**40, 2**41))}


def test_gray_index_leaves_groups_early():
    codes = np.random.default_rng(6).integers(0, 2**63, 2000).astype(np.uint64)
    index = simhash.GrayIndex(codes)
    assert len(index.levels) == 4 and all((index.codes[:8] ^ index.levels[1][0][0]) & index.levels[1][1][0] == 0)
    assert all(len(found) == 0 for found in index.search(0, 2000, 3))


def plain_removal(texts, window):
    seen, result = {}, {}
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            seen.setdefault(tuple(words[i][k : k + window]), i)
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - window + 1):
            if seen[tuple(own[k : k + window])] < i:
                gone.update(range(k, k + window))
        result[i] = b" ".join(w for k, w in enumerate(own) if k not in gone).decode(), len(gone)
    return result


def test_repeated_passages_match_brute_force(spark, docs):
    rng = random.Random(2)
    pool = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(10, 60))) for _ in range(12)]
    texts = {i: "  ".join(rng.choices(pool, k=rng.randint(1, 4))) for i in range(120)}
    texts |= {200: pool[0], 201: pool[0], 202: None, 203: ""}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    for window, shortest in ((16, 4), (15, 5)):
        found = substring_dedup.remove_repeated_passages(table, window, shortest).collect()
        assert {r.id: (r.kept_text, r.n_removed) for r in found} == plain_removal(texts, window)
    odd = {r.id: r for r in substring_dedup.remove_repeated_passages(docs, 5, 5).collect()}
    assert odd[None].n_removed == 0 and odd[1].n_removed == 0 and odd[3].kept_text == ""
    assert substring_dedup.remove_repeated_passages(docs.limit(0)).count() == 0


def test_passages_whose_marker_hashes_collide_stay(spark):
    # made-up words of two letters in the Thue-Morse order and in its opposite: polynomial hashes modulo 2**64 cannot tell them apart
    def odd(n):
        return n.bit_count() & 1

    rng = random.Random(1)
    plain = ["".join(rng.choices("cdefgh", k=6)) for _ in range(50)]
    for _ in range(3):
        texts = []
        for flip in (0, 1):
            words = list(plain)
            words[25:41] = ["".join("ab"[odd(i) ^ odd(j) ^ flip] for j in range(64)) + "x" * 63 for i in range(16)]
            texts.append(" ".join(words))
        assert texts[0] != texts[1]
        table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        assert [r.n_removed for r in substring_dedup.remove_repeated_passages(table).collect()] == [0, 0]
        plain = ["".join(rng.choices("cdefgh", k=6)) for _ in range(50)]


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((60, 16))
    noisy = centres[rng.choice(60, 900, p=[0.4, *[0.6 / 59] * 59])] + rng.standard_normal((900, 16)) * 0.2
    rows = [(i, i % 2, v.tolist()) for i, v in enumerate(noisy)]
    rows += [(i + 900, 0, rows[0][2]) for i in range(3)]
    odd = [(1000, 0, None), (1001, None, rows[0][2]), (1002, 0, [0.0] * 16), (1003, 0, [None] * 16)]
    odd += [(1004, 0, [float("nan")] * 16), (1005, 0, [1.0]), (1006, 0, [])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, label int, embedding array<double>")
    found = {r.id: r for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    unit = np.array([r[2] for r in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    labels = np.array([r[1] for r in rows])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    links = [(rows[i][0], rows[j][0]) for i, j in zip(*np.nonzero(near))]
    low = roots([r[0] for r in rows], links)
    assert len(found) == len(rows) + len(odd)
    for k, (i, _, _) in enumerate(rows):
        assert (found[i].n_links, found[i].component_id) == (near[k].sum() - 1, low[i])
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i, _, _ in odd)
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_repeated_rows_and_equal_vectors(spark):
    rows = [(5, 0, [1.0, 0.0]), (5, 0, [1.0, 0.0]), (6, 0, [2.0, -0.0]), (7, 0, [1.0, 0.1]), (8, 1, [1.0, 0.0]), (9, 2, [0.0, 1.0]), (4, 2, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = sorted(tuple(r) for r in embedding_dedup.near_duplicate_vectors(table).collect())
    assert found == [(4, 1, 4), (5, 2, 5), (5, 2, 5), (6, 2, 5), (7, 2, 5), (8, 0, 8), (9, 1, 4)]


def test_a_large_group_does_not_hide_missed_pairs(spark):
    # a narrow cone: a third are near copies of one vector, and 400 pairs have a cosine of about 0.95
    rng = np.random.default_rng(8)
    axis = np.full(32, 2 / 32**0.5)

    def unit(rows):
        return rows / np.linalg.norm(rows, axis=-1, keepdims=True)

    cone = unit(axis + unit(rng.standard_normal((3200, 32))))
    pairs = unit(cone[:400] + 0.32 * unit(rng.standard_normal((400, 32))))
    copies = unit(cone[-1] + 0.02 * unit(rng.standard_normal((1600, 32))))
    vectors = np.concatenate([cone, pairs, copies])
    table = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, label int, embedding array<double>")
    near = vectors @ vectors.T >= 0.93
    low = roots(range(len(vectors)), [(i, j) for i, j in zip(*(x.tolist() for x in np.nonzero(near))) if i < j])
    found = {r.id: r.component_id for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    wrong = sum(found[i] != low[i] for i in low)
    assert wrong <= 0.01 * 400, wrong


def test_copies_leave_room_for_neighbours_outside_the_group(spark):
    pairs = [(0, i, 0.99) for i in range(1, 11)] + [(0, 20, 0.9), (0, 21, 0.8)]
    groups = spark.createDataFrame([(i, 0) for i in range(11)], "node long, component long")
    lists = embedding_dedup.nearest(spark.createDataFrame(pairs, "a long, b long, cosine double"), groups, 6).where("node = 0")
    assert sorted(r.near for r in lists.collect()) == [1, 2, 3, 4, 5, 6, 20, 21]
