"""Whitening of embeddings by their principal components.

Vectors are scaled to whole numbers, so sums and products over all rows are
exact, in any order. Only two things of fixed size reach the driver: the sums per
dimension and the matrix of products. There the covariance is taken apart by
spectral divide and conquer: the polar factor of the shifted matrix, found by
dynamically weighted Halley iterations (QDWH), tells which directions lie above the
shift; each side is a smaller problem of the same kind, down to single
components. The components then go to every task, which projects its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 64, 1_000_000
_EPS = np.finfo(float).eps
_EXACT = 2 ** 53  # whole numbers below it are exact in double precision


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvalues' signs, by QDWH."""
    x = a / np.linalg.norm(a)
    low = max(0.9 * np.linalg.svd(x, compute_uv=False)[-1], _EPS)  # below all singular values
    unit = np.eye(len(a))
    for _ in range(12):
        square = low * low
        d = np.cbrt(4 * (1 - square) / (square * square))
        weight = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        # x (b/c I + (weight - b/c) (I + c x'x)^-1), by an orthogonal factorization, which is stable for any c.
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, unit]))
        new = b / c * x + (weight - b / c) / np.sqrt(c) * q[:len(a)] @ q[len(a):].T
        new = (new + new.T) / 2
        moved, x = np.linalg.norm(new - x), new
        low = min(1.0, low * (weight + b * square) / (1 + c * square))
        if moved < np.cbrt(_EPS) and 1 - low < 10 * _EPS:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the directions above and below a shift; None if all eigenvalues are equal."""
    size, unit = len(a), np.eye(len(a))
    diagonal = np.diag(a)
    spread = np.linalg.norm(a - diagonal.mean() * unit)
    if spread <= 4 * size * _EPS * np.linalg.norm(a):
        return None
    # The mean lies between the least and the greatest eigenvalue; a shift that hits one is moved.
    for shift in (np.median(diagonal), *(diagonal.mean() + k * spread / size / 8 for k in (0, 1, -1, 2, -2))):
        projector = (polar_factor(a - shift * unit) + unit) / 2
        above = int(round(np.trace(projector)))
        if 0 < above < size and np.linalg.norm(projector @ projector - projector) < 1e-10 * size:
            # The projector's largest columns, then one more step, span the upper side.
            order = np.argsort(-np.diag(projector), kind="stable")
            basis = np.linalg.qr(projector[:, order], mode="complete")[0]
            basis = np.linalg.qr(np.hstack([projector @ basis[:, :above], basis[:, above:]]))[0]
            return basis[:, :above], basis[:, above:]
    raise ArithmeticError("no shift separates the eigenvalues")


def components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    a = (a + a.T) / 2
    if count <= 0:
        return np.zeros(0), np.zeros((len(a), 0))
    sides = _split(a) if len(a) > 1 else None
    if sides is None:
        return np.diag(a)[:count].copy(), np.eye(len(a))[:, :count]
    values, vectors = [], []
    for basis in sides:  # the upper side first: the lower one only gives what is still wanted
        e, v = components(basis.T @ a @ basis, count - sum(map(len, values)))
        values.append(e)
        vectors.append(basis @ v)
    return np.concatenate(values), np.hstack(vectors)


def _whole_vectors(rows: DataFrame) -> DataFrame:
    """``(vec_id, x)``: complete vectors as whole numbers."""
    vector = F.col("v")
    complete = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0 ** 52))
    # Guarded by the check itself, since Spark may run later filters first.
    whole = F.when(complete & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c * SCALE).cast("long") + OFFSET))
    return (rows.select(rows["vec_id"].cast("long").alias("vec_id"), rows["embedding"].cast("array<double>").alias("v"))
            .select("vec_id", whole.alias("x")).where(F.col("x").isNotNull()))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _products(shift: np.ndarray):
    """Sums of products of shifted vectors over a task, as one row per matrix row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(total: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.int64()))], ["i", "sums"])

        total, bound = np.zeros((len(shift), len(shift)), np.int64), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            y = _matrix(batch) - shift
            most = int(np.abs(y).max()) ** 2 * len(y)
            if most < _EXACT:
                part = y.astype(float)
                part = (part.T @ part).astype(np.int64)
            elif most < 2 ** 62:
                part = y.T @ y
            else:
                raise ArithmeticError("entries are too far apart for exact products")
            if bound + most >= 2 ** 62:
                yield rows(total)
                total, bound = np.zeros_like(total), 0
            total, bound = total + part, bound + most
        if bound:
            yield rows(total)

    return run


def whiten(embeddings: DataFrame, count: int = 32) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` of every complete vector.

    Vectors that are null, empty or hold a null, a non-finite entry or one beyond
    2^52 are left out, and so are those whose length isn't the most frequent
    one. Entry ``c`` counts as ``floor(64 c) + 1000000``. ``whitened`` is the centred
    vector along each component, over the square root of its eigenvalue;
    components without any variance can't be whitened and give no rows, and
    neither does an empty table. ``deviation`` is the exact sum of
    ``(n x - S)^2``, null where a long can't hold it. ``identity_error`` is how far
    the covariance of the whitened vectors is from the identity, by the exact covariance
    of the vectors.
    """
    spark, vectors = embeddings.sparkSession, _whole_vectors(embeddings)
    names = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    # (length, dimension) -> n and sum; as many rows as vectors have dimensions.
    entries = vectors.select(F.size("x").alias("dims"), F.posexplode("x").alias("i", "x"))
    sums = entries.groupBy("dims", "i").agg(F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(20,0)")).alias("s")).collect()
    if not sums:
        return spark.createDataFrame([], names)
    dims, n = max(((r["dims"], r["n"]) for r in sums), key=lambda r: (r[1], r[0]))
    s = [int(r["s"]) for r in sorted(sums, key=lambda r: r["i"]) if r["dims"] == dims]
    vectors = vectors.where(F.size("x") == dims)

    # Products of y = x - shift, a whole number near the mean, then centred exactly.
    shift = np.array([v // n for v in s], np.int64)
    totals = (vectors.mapInArrow(_products(shift), "i int, sums array<long>").select("i", F.posexplode("sums").alias("j", "p"))
              .groupBy("i", "j").agg(F.sum(F.col("p").cast("decimal(38,0)")).alias("p")).collect())
    t = [v - n * int(m) for v, m in zip(s, shift)]
    covariance = np.zeros((dims, dims))
    for r in totals:
        covariance[r["i"], r["j"]] = (n * int(r["p"]) - t[r["i"]] * t[r["j"]]) / n ** 2

    values, axes = components(covariance, min(count, dims))
    some = values > dims * _EPS * max(values[0], 0)
    values, axes = values[some], axes[:, some]
    explained = values / np.trace(covariance) if len(values) else values
    directions = axes / np.sqrt(values)
    error = float(np.abs(directions.T @ covariance @ directions - np.eye(len(values))).max()) if len(values) else 0.0
    rest = np.array([v / n for v in t])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            y = _matrix(batch) - shift
            if (n * (int(np.abs(y).max()) + 1)) ** 2 * dims < 2 ** 62:
                whole = ((n * y - np.array(t)) ** 2).sum(1).tolist()
            else:
                whole = [sum((n * a - b) ** 2 for a, b in zip(row, t)) for row in y.tolist()]
            deviation = pa.array([d if d < 2 ** 63 else None for d in whole], pa.int64())
            at = pa.array(np.repeat(np.arange(batch.num_rows), k))
            rows = batch.num_rows * k
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(at), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                 pa.array(np.full(rows, n)), deviation.take(at), pa.array(((y - rest) @ directions).ravel()),
                 pa.array(np.tile(explained, batch.num_rows)), pa.array(np.full(rows, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, names) if len(values) else spark.createDataFrame([], names)
