"""Whitening of vectors: uncorrelated components of equal variance.

Tasks reduce their centred rows to triangles by QR, and triangles of tasks to one, which has the
singular values and right singular vectors of all rows.  Products of rows are never added up, so
small components stay accurate beside large ones.  The last triangle is as wide as a vector, however
many rows there are: Householder reflections make it bidiagonal, the dqds algorithm gives its
singular values, and twisted factorisations their vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll.llm.common import read_raw, stored, unused_name

#: Whole numbers stand for entries in steps of 1/64, moved to be positive.
SCALE, SHIFT = 64, 1_000_000
#: Entries beyond this size either way are held at it, so that sums of a batch fit 64 bits.
LARGEST = 1 << 40
#: Triangles are merged by this many tasks, then by one.
MERGING_TASKS = 32
EPSILON = np.finfo(float).eps


def whole_numbers(vector: Column) -> Column:
    """Entries ``c`` as ``floor(64 * c) + 1000000``; NULL for a vector that is NULL or has an entry
    that is NULL or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    scaled = F.transform(vector, lambda c: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(
        F.lit(float(LARGEST)), c.cast("double") * SCALE))).cast("long") + SHIFT)
    return F.when(finite, scaled)


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; one that is shorter goes on with zero entries."""
    matrix = np.full((len(vectors), width), SHIFT, np.int64)
    for row, vector in zip(matrix, vectors):
        row[:len(vector)] = vector
    return matrix


def triangle(rows: np.ndarray) -> np.ndarray:
    """At most as many rows as columns, with the same singular values and right vectors."""
    return np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows


def merge_triangles(batches):
    merged = None
    for batch in batches:
        if len(batch):
            rows = np.stack(batch["row"].to_numpy())
            merged = triangle(rows if merged is None else np.vstack([merged, rows]))
    if merged is not None:
        yield pd.DataFrame({"row": list(merged)})


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper neighbours and ``V`` with ``matrix = U B V'``, by Householder reflections."""
    b = np.array(matrix, float)
    size = b.shape[1]
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        mirror = x.copy()
        mirror[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(mirror)
        return mirror / length if length else mirror

    for k in range(size):
        u = reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(u, u @ b[k:, k:])
        if k + 2 < size:
            v = reflector(b[k, k + 1:])
            b[k:, k + 1:] -= 2 * np.outer(b[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(b).copy(), np.diag(b, 1).copy(), right


def qd_step(q: list[float], e: list[float], shift: float):
    """One dqds transform of squared diagonals and neighbours; None where ``shift`` is too large.

    The third result bounds the smallest squared singular value from below if ``shift`` is 0.
    """
    new_q, new_e, d, inverse = [], [], q[0] - shift, 0.0
    for next_q, old_e in zip(q[1:], e):
        if d <= 0:
            return None
        inverse += 1 / d
        new_q.append(d + old_e)
        ratio = next_q / new_q[-1]
        new_e.append(old_e * ratio)
        d = d * ratio - shift
    if d < 0:
        return None
    return [*new_q, d], new_e, 1 / (inverse + 1 / d) if d else 0.0


def squared_singular_values(diagonal: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """All squared singular values of a bidiagonal matrix, largest first, by shifted dqds."""
    found: list[float] = []
    pieces = [(list(diagonal ** 2), list(neighbours ** 2), 0.0)]
    while pieces:
        q, e, shifted = pieces.pop()
        while q:
            split = next((i for i in range(len(e) - 1, -1, -1)
                          if e[i] <= EPSILON ** 2 * (shifted + min(q[i], q[i + 1]))
                          or e[i] <= EPSILON * EPSILON * shifted), None)
            if split is not None and split < len(q) - 2:
                pieces.append((q[:split + 1], e[:split], shifted))
                q, e = q[split + 1:], e[split + 1:]
            elif split is not None or len(q) == 1:
                found.append(shifted + q.pop())
                e = e[:-1]
            else:
                q, e, bound = qd_step(q, e, 0.0)
                shift = bound * (1 - 64 * EPSILON)
                while shift > EPSILON * shifted:
                    moved = qd_step(q, e, shift)
                    if moved:
                        q, e, shifted = moved[0], moved[1], shifted + shift
                        break
                    shift /= 2
    return np.sort(np.array(found))[::-1]


class TwistedFactors:
    """``B'B - value`` factored from both ends, meeting where the rest is smallest."""

    def __init__(self, diagonal: np.ndarray, neighbours: np.ndarray, value: float):
        n, tiny = len(diagonal), value * EPSILON  # in place of a zero pivot
        d, ratio = diagonal ** 2, neighbours / diagonal[:-1]
        self.down, self.up = np.zeros(n), np.zeros(n)
        self.below, self.above = np.zeros(n), np.zeros(n)  # multipliers of the lower and the upper part
        s, p = np.full(n, -value), np.full(n, d[-1] - value)
        for i in range(n - 1):
            self.down[i] = s[i] + d[i] or tiny
            self.below[i] = d[i] * ratio[i] / self.down[i]
            s[i + 1] = self.below[i] * ratio[i] * s[i] - value
        for i in range(n - 2, -1, -1):
            p[i + 1] = p[i + 1] or tiny
            self.up[i + 1] = d[i] * ratio[i] ** 2 + p[i + 1] or tiny
            self.above[i] = d[i] * ratio[i] / self.up[i + 1]
            p[i] = p[i + 1] * d[i] / self.up[i + 1] - value
        rest = s + p + value
        self.twist = int(np.argmin(np.abs(rest)))
        self.rest = rest[self.twist] or tiny

    def solve(self, right: np.ndarray) -> np.ndarray:
        """A unit vector along the solution of ``(B'B - value) x = right``."""
        x, r, n = right.astype(float), self.twist, len(right)
        for i in range(r):
            x[i + 1] -= self.below[i] * x[i]
        for i in range(n - 1, r, -1):
            x[i - 1] -= self.above[i - 1] * x[i]
        scale = np.concatenate([self.down[:r], [self.rest], self.up[r + 1:]])
        x /= np.abs(x).max() or 1.0
        x = x * (np.abs(scale).min() / scale)
        for i in range(r - 1, -1, -1):
            x[i] -= self.below[i] * x[i + 1]
        for i in range(r, n - 1):
            x[i + 1] -= self.above[i] * x[i]
        return x / np.linalg.norm(x)


def principal_axes(rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The largest squared singular values of ``rows``, their right vectors as columns, and the sum
    of all squared singular values.  Values that are zero up to rounding are left out."""
    size = rows.shape[1]
    square = np.zeros((size, size))
    square[:min(len(rows), size)] = triangle(rows)
    scale = np.abs(square).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((size, 0)), 0.0
    diagonal, neighbours, right = bidiagonal(square / scale)
    least = EPSILON * max(np.abs(diagonal).max(), np.abs(neighbours).max(initial=0))
    diagonal[np.abs(diagonal) < least] = least
    neighbours[np.abs(neighbours) < least] = 0.0
    values = squared_singular_values(diagonal, neighbours)
    kept = values[:count][values[:count] > values[0] * (size * EPSILON) ** 2 * 64]
    vectors, random = np.zeros((size, len(kept))), np.random.default_rng(0)
    for k, value in enumerate(kept):
        factors = TwistedFactors(diagonal, neighbours, value)
        vector = factors.solve(np.eye(size)[factors.twist])
        close = vectors[:, :k][:, kept[:k] - value < 1e-3 * value]
        if close.shape[1]:  # near-equal values share a plane: take a direction of it that is still free
            if np.linalg.norm(vector - close @ (close.T @ vector)) < 0.5:
                vector = random.standard_normal(size)
            for _ in range(4):
                for _ in range(2):
                    vector = vector - close @ (close.T @ vector)
                vector = factors.solve(vector)
            for _ in range(2):
                vector = vector - close @ (close.T @ vector)
                vector /= np.linalg.norm(vector)
        vectors[:, k] = vector
    return kept * scale ** 2, right @ vectors, float((values * scale ** 2).sum())


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit_whitening` learns; as wide as a vector, whatever the number of rows."""

    rows: int               # different vectors
    sums: list[int]         # of each entry over them
    axes: np.ndarray        # a unit vector per column
    variances: np.ndarray   # along the axes, falling
    explained: np.ndarray   # shares of the total variance
    identity_error: float   # of the whitened vectors' covariance, at worst

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """Rows less the mean.  Its whole part goes first, which is exact."""
        whole = np.array([s // self.rows for s in self.sums], np.int64)
        part = np.array([s % self.rows / self.rows for s in self.sums])
        return (matrix - whole) - part

    def whitened(self, matrix: np.ndarray) -> np.ndarray:
        return self.centred(matrix) @ self.axes / np.sqrt(self.variances)

    def deviations(self, matrix: np.ndarray) -> list[int | None]:
        """Sums of ``(rows * x - sum) ** 2``, exact; None where one does not fit 64 bits."""
        whole = np.array([s // self.rows for s in self.sums], np.int64)
        near, part = matrix - whole, [s % self.rows for s in self.sums]
        most = self.rows * (int(np.abs(near).max(initial=0)) + 1)
        if most ** 2 * max(1, matrix.shape[1]) < 1 << 63:
            return ((near * self.rows - np.array(part, np.int64)) ** 2).sum(axis=1).tolist()
        exact = (sum((int(x) * self.rows - p) ** 2 for x, p in zip(row, part)) for row in near)
        return [d if d < 1 << 63 else None for d in exact]


def summed(parts: DataFrame, kind: str) -> list:
    """Entry by entry, the sum of the arrays in column ``part``."""
    rows = (parts.select(F.posexplode("part").alias("at", "value")).groupBy("at")
            .agg(F.sum("value").cast(kind).alias("total")).collect())
    return [r.total for r in sorted(rows, key=lambda r: r.at)]


def fit_whitening(vectors: DataFrame, count: int = 16) -> Whitening | None:
    """Learns the ``count`` main components from column ``x`` of whole numbers, each different
    vector once.  None without a vector that differs from the others."""
    fit = stored(vectors.select("x").where("x IS NOT NULL").distinct(), "whitening-vectors")
    rows, width = fit.agg(F.count("*"), F.max(F.size("x"))).first()
    if rows < 2 or not width:
        return None

    def add(batches):
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"part": [[Decimal(int(s)) for s in as_matrix(batch["x"], width).sum(axis=0)]]})

    sums = [int(s) for s in summed(fit.mapInPandas(add, "part array<decimal(38,0)>"), "decimal(38,0)")]
    start = Whitening(rows, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0), 0.0)

    def centre(batches):
        return merge_triangles(pd.DataFrame({"row": list(start.centred(as_matrix(b["x"], width)))}) for b in batches)

    triangles = fit.mapInPandas(centre, "row array<double>")
    for tasks in (MERGING_TASKS, 1):
        triangles = triangles.repartition(tasks).mapInPandas(merge_triangles, "row array<double>")
    squares, axes, total = principal_axes(np.array([r.row for r in triangles.collect()]), count)
    if not len(squares):
        return None
    found = Whitening(rows, sums, axes, squares / rows, squares / total, 0.0)

    def check(batches):
        for batch in batches:
            if len(batch):
                white = found.whitened(as_matrix(batch["x"], width))
                yield pd.DataFrame({"part": [np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])]})

    moments = np.array(summed(fit.mapInPandas(check, "part array<double>"), "double")) / rows
    k = len(squares)
    covariance = moments[k:].reshape(k, k) - np.outer(moments[:k], moments[:k])
    return Whitening(rows, sums, axes, squares / rows, squares / total, float(np.abs(covariance - np.eye(k)).max()))


def whiten(vectors: DataFrame, vector_col: str = "embedding", name: str = "whitened", count: int = 16) -> DataFrame:
    """``vectors`` with a struct column ``name``: ``deviation`` and an array ``values``, one for each
    main component, and the fit's ``n``, ``explained`` and ``identity_error``.

    Rows whose vector is NULL or has an entry that is NULL or not finite are left out.  Repeated rows
    stay but count once in the fit.  Vectors shorter than the longest go on with zero entries, and
    entries of 2^34 or more either way are held there.  Components without variance have no
    whitened form: there are fewer than ``count`` then, and none for a table whose vectors are all equal.
    """
    x = unused_name(vectors, "whole_numbers")
    usable = vectors.withColumn(x, whole_numbers(F.col(vector_col))).where(F.col(x).isNotNull())
    fit = fit_whitening(usable.select(F.col(x).alias("x")), count)
    result = "struct<n:long,deviation:long,values:array<double>,explained:array<double>,identity_error:double>"
    if fit is None:
        return usable.withColumn(name, F.lit(None).cast(result)).drop(x)

    @F.pandas_udf(result)
    def project(column: pd.Series) -> pd.DataFrame:
        matrix = as_matrix(column, len(fit.sums))
        return pd.DataFrame({
            "n": fit.rows, "deviation": pd.array(fit.deviations(matrix), "Int64"), "values": list(fit.whitened(matrix)),
            "explained": [fit.explained] * len(matrix), "identity_error": fit.identity_error})

    return usable.withColumn(name, project(x)).drop(x)


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """The sixteen main components of every embedding, whitened: one row for each."""
    rows = whiten(read_raw(spark, root, "embeddings").select("vec_id", "embedding"))
    return (rows.select("vec_id", "whitened", F.posexplode("whitened.values").alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "whitened.n", "whitened.deviation",
                    F.col("value").alias("whitened"), F.col("whitened.explained")[F.col("at")].alias("explained"),
                    "whitened.identity_error"))
