"""Near-duplicate documents by SimHash fingerprints searched with vantage-point trees.

Each text gets a 64-bit fingerprint; texts whose fingerprints differ in a few bits are linked,
and a document's component is all it can reach over such links.

Two fingerprints that differ in at most ``bits`` bits differ in at most ``bits // 2`` bits in one
of their 32-bit halves, so one tree per half finds every pair with a small search radius.  A tree
splits fingerprints at the median Hamming distance to a vantage point; by the triangle inequality
a fingerprint can only have neighbours on the far side if its own distance lies within the radius
of the border, and only then it is also sent there.  The upper levels, fitted on a bounded sample,
deal all fingerprints out to shards; each shard goes on with a tree of its own points and compares
whole fingerprints only within the last cells.

Texts with one fingerprint are a single point, and a cell returns one link per point to its
group's smallest id, so large groups of copies never turn into all their pairs.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from taxroll.llm.common import read_raw, stored
from taxroll.operators.graph import edge_components

HALVES = (0xFFFFFFFF, 0xFFFFFFFF00000000)
#: Fingerprints that fit the routing trees: a sample, for the border distances only.
SAMPLE_ROWS = 50_000
SHARD_ROWS = 32_768
CELL_ROWS = 512

#: For each byte, its eight bits as eight one-byte counters in one word.
BIT_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1,
                          bitorder="little").view("<u8").ravel()


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII space splits
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle \
        else [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(g, 42) for g in grams), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65280):  # 255 hashes at a time cannot overflow a one-byte counter
        lanes = BIT_LANES[hashes[at:at + 65280].view(np.uint8).reshape(-1, 8)]
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
        ones += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint_column(text, shingle: int):
    @F.pandas_udf(T.LongType())
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return fingerprint(text)


def distance(a: np.ndarray, b: np.ndarray, half: int) -> np.ndarray:
    return np.bitwise_count((a ^ b) & np.uint64(half)).astype(np.int16)


def vantage_tree(points: np.ndarray, half: int, radius: int, cell_rows: float):
    """Vantage points and border distances of a complete binary tree, children of i at 2i+1, 2i+2.

    Of eight candidates the vantage point with the fewest points near its border is taken.  Where
    even then most points would go to both sides (a dense group of near copies), the cell stays
    whole: everything lies inside a border of 127.
    """
    depth = max(0, int(np.ceil(np.log2(max(1, len(points)) / cell_rows))))
    vantage = np.zeros(2 ** depth - 1, np.uint64)
    border = np.full(2 ** depth - 1, 127, np.int16)
    cells = {0: points}
    for node in range(len(vantage)):
        inside = cells.pop(node, points[:0])
        if len(inside) > max(1, cell_rows / 2):
            best = 0.6
            for point in inside[::max(1, len(inside) // 8)][:8]:
                far = distance(inside, point, half)
                median = int(np.median(far))
                for cut in (median - 1, median):
                    both = np.mean((far > cut - radius) & (far <= cut + radius))
                    if both < best and (far <= cut).any() and (far > cut).any():
                        best, vantage[node], border[node] = both, point, cut
        out = distance(inside, vantage[node], half) > border[node]
        cells[2 * node + 1], cells[2 * node + 2] = inside[~out], inside[out]
    return depth, vantage, border


def cells_within(tree, points: np.ndarray, half: int, radius: int):
    """``(row, cell)`` for each cell that can hold a neighbour of a point within ``radius``."""
    depth, vantage, border = tree
    rows, nodes = np.arange(len(points)), np.zeros(len(points), np.int64)
    for _ in range(depth):
        far = distance(points[rows], vantage[nodes], half)
        inner, outer = far - radius <= border[nodes], far + radius > border[nodes]
        rows, nodes = (np.concatenate([rows[inner], rows[outer]]),
                       np.concatenate([2 * nodes[inner] + 1, 2 * nodes[outer] + 2]))
    return rows, nodes


def cell_links(points: np.ndarray, ids: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links of each point to the smallest id of its group within one cell."""
    if len(points) <= 4 * CELL_ROWS:  # most points have no neighbour at all
        near = np.bitwise_count(points[:, None] ^ points) <= bits
        some = near.sum(axis=1) > 1
        points, ids = points[some], ids[some]
    left, links = np.arange(len(points)), []
    while len(left):
        group, queue, left = [left[0]], [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count(points[left] ^ points[queue.pop()]) <= bits
            if near.any():
                group.extend(left[near])
                queue.extend(left[near])
                left = left[~near]
        if len(group) > 1:
            members = ids[group]
            links += [(int(i), int(members.min())) for i in members if i != members.min()]
    return links


def fingerprint_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links ``(a, b)`` between the ids of ``prints`` (``fingerprint`` unique, ``id``) that
    connect exactly the fingerprints within ``bits`` bits of each other."""
    spark, radius = prints.sparkSession, bits // 2
    total = prints.count()
    sample = np.array([r[0] for r in prints.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_ROWS)
                       .select("fingerprint").collect()], np.int64).view(np.uint64)
    cell_rows = max(1, SHARD_ROWS * len(sample) / max(1, total))
    trees = [vantage_tree(sample, half, radius, cell_rows) for half in HALVES]

    def deal(batches):
        for batch in batches:
            points = batch["fingerprint"].to_numpy("int64").view(np.uint64)
            for number, (half, tree) in enumerate(zip(HALVES, trees)):
                rows, cells = cells_within(tree, points, half, radius)
                yield batch.iloc[rows].assign(shard=2 * cells + number)

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        half = HALVES[shard["shard"].iloc[0] % 2]
        points = shard["fingerprint"].to_numpy("int64").view(np.uint64)
        ids = shard["id"].to_numpy("int64")
        tree = vantage_tree(points, half, radius, CELL_ROWS)
        rows, cells = cells_within(tree, points, half, radius)
        order = np.argsort(cells, kind="stable")
        links = set()
        for members in np.split(rows[order], np.flatnonzero(np.diff(cells[order])) + 1):
            links.update(cell_links(points[members], ids[members], bits))
        return pd.DataFrame(list(links), columns=["a", "b"], dtype="int64")

    return (prints.mapInPandas(deal, "fingerprint long, id long, shard long")
            .groupBy("shard").applyInPandas(link, "a long, b long")
            if total > 1 else spark.createDataFrame([], "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, bits: int = 3) -> DataFrame:
    """``(id_col, fingerprint, component_id)``: one row per row of ``docs``.

    ``fingerprint`` is the SimHash of the text's ``shingle``-word sequences, lower-cased in A-Z
    (a shorter text is one sequence).  ``component_id`` is the smallest id that can be reached
    over links of at most ``bits`` differing bits, the document's own included.  NULL and empty
    texts have fingerprint 0 and are linked like any other.  Repeated rows repeat in the result.
    A row without an id takes the component of equal fingerprints that have one, else NULL.
    Other columns of ``docs`` play no part.
    """
    prints = stored(docs.select(F.col(id_col).cast("long").alias("id"),
                                fingerprint_column(F.col(text_col), shingle).alias("fingerprint")),
                    "fingerprints")
    points = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "fingerprint-ids")
    groups = edge_components(fingerprint_links(points.where("id IS NOT NULL"), bits))
    components = (points.join(groups, points["id"] == groups["node"], "left")
                  .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return (prints.join(components, "fingerprint", "left")
            .select(F.col("id").alias(id_col),
                    F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = 3, bits: int = 3) -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate component, and that once.

    Rows without an id cannot be told apart and stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, bits)
    keep = found.where(F.col(id_col) == F.col("component_id")).select(id_col)
    return (docs.join(keep, id_col, "left_semi").dropDuplicates([id_col]).select(docs.columns)
            .unionByName(docs.where(F.col(id_col).isNull())))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document, to keep one text of each group."""
    return near_duplicates(read_raw(spark, root, "documents"))
