"""Near-duplicate embeddings by NN-descent.

Vectors with equal values are searched as one. Every vector keeps a list of its nearest neighbours so far. The lists start
from vectors that fall on the same side of random planes, and are refined in
rounds: a neighbour of a neighbour is likely a neighbour. Neighbours outside a
vector's own group have places of their own, so that copies never fill its list,
and rounds go on until none finds a link between groups. Vectors from a sample of
groups, compared with all others, measure the recall; until it suffices more planes
are drawn, or all pairs are compared once that is less work. Links inside
the groups found are then counted exactly, block by block.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from rentlens._shipping import ship_by_value
from rentlens.llm.common import stored
from rentlens.llm.components import connected_components

NEXT = 24
BLOCK = 512


def rows_of(column) -> np.ndarray:
    """A list column of equally long lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scale vectors to length one, with a digest of label and values; leave out those that cannot be compared."""
    for batch in batches:
        ids, groups, units, digests = [], [], [], []
        for row, label, vector in zip(*(c.to_pylist() for c in batch.columns)):
            values = np.array([np.nan if v is None else v for v in vector or ()], float)
            top = np.abs(values).max() if len(values) else 0.0
            if label is not None and row is not None and 0 < top < np.inf:
                values = values / top
                ids.append(row)
                groups.append(f"{len(values)} {label}")
                units.append(values / math.sqrt(values @ values) + 0.0)
                digests.append(hashlib.blake2b(units[-1].tobytes() + groups[-1].encode(), digest_size=16).digest())
        columns = [pa.array(ids, pa.int64()), pa.array(groups, pa.string()), pa.array(units, pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(digests, pa.binary())], ["id", "label", "unit", "digest"])


def _sides(planes: int, tables: range, seed: int):
    """For every table, on which side of its random planes each vector lies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column(2).to_pylist()
            for size in sorted({len(u) for u in units}):
                own = [i for i, u in enumerate(units) if len(u) == size]
                part = batch.take(pa.array(own))
                matrix = np.array([units[i] for i in own])
                for table in tables:
                    normals = np.random.default_rng([seed, table, size]).standard_normal((size, planes + 1))
                    heights = matrix @ normals
                    sides = (heights[:, :planes] > 0) @ (1 << np.arange(planes, dtype=np.int64))
                    keys = pa.array([f"{label} {table} {side}" for label, side in zip(part.column(1).to_pylist(), sides)])
                    yield pa.RecordBatch.from_arrays(
                        [keys, pa.array(heights[:, planes]), part.column(0), part.column(2)], ["key", "height", "id", "unit"]
                    )

    return run


def _neighbours_in_order(floor: float):
    """Pairs of vectors at most ``NEXT`` rows apart on the same side of all planes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            fresh = 0
            if carried is not None:
                fresh, table = len(carried), pa.concat_tables([carried, table]).combine_chunks()
            keys = table.column("key").combine_chunks().dictionary_encode().indices.to_numpy()
            ids = table.column("id").to_numpy()
            sizes = pa.compute.list_value_length(table.column("unit")).to_numpy()
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                units = rows_of(table.column("unit").take(pa.array(own)))
                left, right, cosines = [], [], []
                for step in range(1, min(NEXT, len(own) - 1) + 1):
                    same = np.flatnonzero((keys[own[step:]] == keys[own[:-step]]) & (own[step:] >= fresh))
                    cosine = np.einsum("ij,ij->i", units[same], units[same + step])
                    near = cosine >= floor
                    left.append(ids[own[same[near]]])
                    right.append(ids[own[same[near] + step]])
                    cosines.append(cosine[near])
                if left:
                    a, b = np.concatenate(left), np.concatenate(right)
                    columns = [np.minimum(a, b), np.maximum(a, b), np.concatenate(cosines)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "cosine"])
            carried = table.slice(max(0, table.num_rows - NEXT))

    return run


def first_pairs(vectors: DataFrame, planes: int, tables: range, floor: float, seed: int) -> DataFrame:
    """(a, b, cosine): scored pairs of vectors that random planes do not separate."""
    placed = vectors.mapInArrow(_sides(planes, tables, seed), "key string, height double, id long, unit array<double>")
    # vectors on one side of all planes may be very many: deal them out by height as well
    ordered = placed.repartitionByRange("key", "height", "id").sortWithinPartitions("key", "height", "id")
    return ordered.mapInArrow(_neighbours_in_order(floor), "a long, b long, cosine double").distinct()


def nearest(pairs: DataFrame, groups: DataFrame, size: int) -> DataFrame:
    """(node, near, component): each vector's ``size`` best neighbours in its own
    group and as many outside it, with the group of the neighbour."""
    own = groups.select(F.col("node").alias("a"), F.col("component").alias("group_a"))
    other = groups.select(F.col("node").alias("b"), F.col("component").alias("group_b"))
    pairs = pairs.join(own, "a", "left").join(other, "b", "left")
    pairs = pairs.withColumns({"group_a": F.coalesce("group_a", "a"), "group_b": F.coalesce("group_b", "b")})
    pairs = pairs.withColumn("inside", F.col("group_a") == F.col("group_b"))
    both = pairs.select(F.col("a").alias("node"), F.col("b").alias("near"), F.col("group_b").alias("component"), "inside", "cosine")
    both = both.unionByName(
        pairs.select(F.col("b").alias("node"), F.col("a").alias("near"), F.col("group_a").alias("component"), "inside", "cosine")
    )
    best = Window.partitionBy("node", "inside").orderBy(F.desc("cosine"), "near")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size).select("node", "near", "component")


def refine(vectors: DataFrame, pairs: DataFrame, groups: DataFrame, size: int, floor: float) -> DataFrame:
    """Pairs of vectors of different groups that share a listed neighbour and have not been scored yet."""
    lists = stored(nearest(pairs, groups, size), "embedding-dedup")
    a = lists.select("node", F.col("near").alias("a"), F.col("component").alias("group_a"))
    b = lists.select("node", F.col("near").alias("b"), F.col("component").alias("group_b"))
    fresh = a.join(b, "node").where("a < b AND group_a != group_b").select("a", "b").distinct().join(pairs, ["a", "b"], "left_anti")
    left = vectors.select(F.col("id").alias("a"), F.col("unit").alias("unit_a"))
    right = vectors.select(F.col("id").alias("b"), F.col("unit").alias("unit_b"))
    both = fresh.join(right, "b").join(left, "a").select("a", "b", "unit_a", "unit_b")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = [
                float(np.dot(x.values.to_numpy(), y.values.to_numpy())) for x, y in zip(batch.column(2), batch.column(3))
            ]
            cosines = pa.array(products, pa.float64())
            scored = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), cosines], ["a", "b", "cosine"])
            yield scored.filter(pa.compute.greater_equal(cosines, floor))

    return both.mapInArrow(score, "a long, b long, cosine double")


def with_groups(vectors: DataFrame, groups: DataFrame) -> DataFrame:
    """(id, label, unit, component) of all vectors; one without links is its own group."""
    return vectors.join(groups, vectors.id == groups.node, "left").select(
        "id", "label", "unit", F.coalesce("component", "id").alias("component")
    )


def one_link_each(rows: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Positions of the first link of each row to each group."""
    return np.unique(np.stack([rows, groups]), axis=1, return_index=True)[1]


def missed_links(known: DataFrame, threshold: float, enough: int, seed: int, step: int = 4096, steps: int = 16) -> tuple[DataFrame, int, int]:
    """Compare one vector from each of many groups with all others: (a, b, cosine)
    of links between different groups, how many of the vectors have one, and how
    many have any link.

    A large group counts once, like a small one. ``step`` more groups are
    taken until ``enough`` vectors with links have been seen, all groups have been
    taken, or ``steps`` are done: links are then so rare that the sample says
    how many vectors lack one, not which share of the links is known.
    """
    members = known.groupBy("component").agg(F.min_by("id", F.xxhash64("id", F.lit(seed))).alias("id"))
    members = stored(members.select("id", F.xxhash64("component", F.lit(seed)).alias("place")), "embedding-dedup")
    missed, lost, linked = None, 0, 0
    for turn in range(steps):
        chosen = members.orderBy("place", "id").offset(turn * step).limit(step).select("id")
        chosen = known.join(F.broadcast(chosen), "id").select("id", "label", "unit", "component").toArrow()
        if not chosen.num_rows:
            break
        names = np.array(chosen.column("label").to_pylist())
        by_label = {}
        for label in np.unique(names).tolist():
            own = chosen.take(pa.array(np.flatnonzero(names == label)))
            by_label[label] = own.column("id").to_numpy(), own.column("component").to_numpy(), rows_of(own.column("unit"))
        links = stored(known.mapInArrow(_compare(by_label, threshold), "a long, b long, cosine double, missed boolean"), "embedding-dedup")
        seen = links.groupBy("b").agg(F.max("missed").alias("missed")).agg(F.count_if("missed"), F.count("*")).first()
        lost, linked = lost + seen[0], linked + seen[1]
        fresh = links.where("missed").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "cosine")
        missed = fresh if missed is None else missed.unionByName(fresh)
        if linked >= enough or chosen.num_rows < step:
            break
    return missed, lost, linked


def _compare(by_label: dict[str, tuple], threshold: float):
    """Links of all vectors to the chosen ones, one for each chosen vector and group in a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                labels = np.array(part.column(1).to_pylist())
                for label in np.unique(labels).tolist():
                    if label not in by_label:
                        continue
                    own, groups, units = by_label[label]
                    rows = part.take(pa.array(np.flatnonzero(labels == label)))
                    ids, components = rows.column(0).to_numpy(), rows.column(3).to_numpy()
                    cosines = rows_of(rows.column(2)) @ units.T
                    i, j = np.nonzero(cosines >= threshold)
                    other = ids[i] != own[j]
                    i, j = i[other], j[other]
                    first = one_link_each(j, components[i])
                    i, j = i[first], j[first]
                    columns = [ids[i], own[j], cosines[i, j], components[i] != groups[j]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "cosine", "missed"])

    return run


def all_missed_links(known: DataFrame, threshold: float) -> DataFrame:
    """(a, b, cosine): links between different groups from all pairs of blocks of
    each label, one for each vector and group in a block."""
    sizes = known.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = known.join(F.broadcast(sizes), "label").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cell = F.concat_ws(" ", F.least("own", "other"), F.greatest("own", "other"), "label")

    def compare(table: pa.Table) -> pa.Table:
        ids, components = table.column("id").to_numpy(), table.column("component").to_numpy()
        units = rows_of(table.column("unit"))
        cosines = units @ units.T
        i, j = np.nonzero((cosines >= threshold) & (components[:, None] != components))
        first = one_link_each(i, components[j])
        i, j = i[first], j[first]
        return pa.table({"a": np.minimum(ids[i], ids[j]), "b": np.maximum(ids[i], ids[j]), "cosine": cosines[i, j]})

    return placed.select(cell.alias("cell"), "id", "component", "unit").groupBy("cell").applyInArrow(compare, "a long, b long, cosine double")


def count_links(vectors: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(id, n_links): links of each grouped vector, from all pairs of blocks of its group.

    ``copies`` in ``vectors`` says for how many equal vectors a row stands.
    """
    sizes = groups.groupBy("component").agg((F.ceil(F.count("*") / BLOCK)).alias("blocks"))
    members = vectors.join(groups, vectors.id == groups.node).join(sizes, "component")
    members = members.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    # small groups share a task; a large one has a task for each pair of its blocks
    spread = F.when(F.col("blocks") == 1, F.concat(F.lit("s"), F.pmod(F.xxhash64("component"), F.lit(256)))).otherwise(
        F.concat_ws(" ", "component", F.least("own", "other"), F.greatest("own", "other"))
    )
    members = members.select(spread.alias("cell"), "component", "own", "id", "unit", "copies")

    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by("component").combine_chunks()
        components, own = table.column("component").to_numpy(), table.column("own").to_numpy()
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        starts = np.flatnonzero(np.r_[True, components[1:] != components[:-1]])
        links = np.zeros(len(ids), np.int64)
        for start, end in zip(starts, np.r_[starts[1:], len(ids)]):
            units = rows_of(table.column("unit").slice(start, end - start))
            near = units @ units.T >= threshold
            np.fill_diagonal(near, False)
            if len(blocks := np.unique(own[start:end])) > 1:
                near &= own[start:end, None] != own[None, start:end]
            links[start:end] = near @ copies[start:end]
        return pa.table({"id": ids, "n": links})

    return members.groupBy("cell").applyInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n_links"))


def near_duplicate_vectors(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.93,
    list_size: int = 6,
    least_recall: float = 0.99,
    audit: int = 200,
    seed: int = 7,
) -> DataFrame:
    """One row per vector: (id, n_links, component_id).

    Vectors of the same label and length are linked when their cosine, in double
    precision, is at least ``threshold``. ``component_id`` is the smallest id that
    links lead to. NULL and zero vectors, vectors with NULL or non-finite
    components and rows with a NULL label or id have no links. Vectors with equal values are
    linked like others. Rows that repeat an id count as one vector and are taken to have the same
    values. An empty table gives an empty result; other columns are not read. The search goes on until, of at least ``audit`` linked vectors
    from different groups, at most ``1 - least_recall`` have a link out of their group.
    """
    ids = F.col(id_col).cast("long").alias("id")
    label = F.col(label_col).cast("string").alias("label")
    rows = embeddings.select(ids, label, F.col(vector_col).cast("array<double>").alias("unit"))
    units = stored(rows.mapInArrow(_units, "id long, label string, unit array<double>, digest binary"), "embedding-dedup")
    members = units.select("id", "digest").distinct()
    sizes = members.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    sizes = stored(sizes, "embedding-dedup")
    vectors = units.join(sizes, ["id", "digest"]).dropDuplicates(["id"]).select("id", "label", "unit", "copies")
    vectors = stored(vectors, "embedding-dedup")
    largest = vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    angle = math.acos(threshold)
    planes = max(0, math.ceil(math.log2(max(largest, 1) / 16)))
    tables = math.ceil(math.log(50) / (1 - angle / math.pi) ** planes)
    # a vector further away than twice the angle of a link lies between no two linked ones
    floor = math.cos(min(2 * angle, math.pi))
    pairs, drawn = None, 0
    while True:
        more = first_pairs(vectors, planes, range(drawn, drawn + tables), floor, seed)
        pairs = stored(more if pairs is None else pairs.unionByName(more).dropDuplicates(["a", "b"]), "embedding-dedup")
        drawn += tables
        while True:
            groups = stored(connected_components(pairs.where(F.col("cosine") >= threshold)), "embedding-dedup")
            fresh = stored(refine(vectors, pairs, groups, list_size, floor), "embedding-dedup")
            pairs = pairs.unionByName(fresh)
            if fresh.where(F.col("cosine") >= threshold).isEmpty():
                break
        known = stored(with_groups(vectors, groups), "embedding-dedup")
        missed, lost, linked = missed_links(known, threshold, audit, seed + drawn)
        enough = lost <= (1 - least_recall) * linked
        # with twice the tables more rows would move than with all pairs of blocks
        exhausted = not enough and 2 * drawn * BLOCK >= largest
        if exhausted:
            missed = all_missed_links(known, threshold)
        if lost:
            pairs = pairs.unionByName(missed)
        if enough or exhausted:
            break
        # vectors that lie close together need more planes to part them
        planes, tables = min(planes + 2, 60), drawn
    if lost:
        groups = stored(connected_components(pairs.where(F.col("cosine") >= threshold)), "embedding-dedup")
    counts = count_links(vectors, groups, threshold)
    linked = groups.join(counts, groups.node == counts.id).select("node", "component", "n_links")
    found = sizes.join(linked, sizes.id == linked.node, "left").select(
        "digest",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    named = members.join(found, "digest").dropDuplicates(["id"]).withColumnRenamed("id", "node")
    return embeddings.select(ids).join(named, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )


ship_by_value(__name__)
