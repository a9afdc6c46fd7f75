"""Whitened embeddings: centred vectors along their leading components, each with variance one."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.eigenpairs import leading_eigenpairs
from reelstats.llm.vectors import is_complete, whole_numbers
from reelstats.runtime import discard, materialize

COMPONENTS = 16
SCALE, SHIFT = 64, 1_000_000  # a component c counts as floor(SCALE * c) + SHIFT
NO_VARIANCE = 1e-12  # of an eigenvalue, against the largest


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the vectors it was fitted on; its size follows from their length alone."""

    n: int
    sums: np.ndarray  # exact, one for each dimension
    trace: float
    values: np.ndarray  # eigenvalues of the covariance, falling
    components: np.ndarray  # unit eigenvectors as columns
    identity_error: float  # largest entry of the whitened covariance minus the identity

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``: exact, and free of the common offset before anything is multiplied."""
        return self.n * x - self.sums

    @property
    def weights(self) -> np.ndarray:
        return self.components / np.sqrt(self.values)


def summed(fit: DataFrame, dims: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all of ``fit``'s vectors of ``measure``, which takes some of them and returns a small matrix."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, dims)
            part = measure(x)
            total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"i": np.arange(total.size, dtype=np.int32), "v": total.ravel()})

    parts = fit.mapInArrow(add, f"i int, v {kind}").groupBy("i").agg(F.sum("v").alias("v"))
    shape = measure(np.zeros((1, dims), np.int64)).shape
    out = np.zeros(int(np.prod(shape)), np.int64 if kind == "long" else np.float64)
    for row in parts.collect():
        out[row.i] = row.v
    return out.reshape(shape)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, column: str = "embedding") -> Whitening | None:
    """The leading ``components`` of the distinct vectors of ``vectors``; None where there are no vectors.

    The covariance is never built: tasks multiply centred vectors by the few
    columns that the eigenvalue search asks for. Components without variance
    are left out, so that there can be fewer than asked for.
    """
    usable = vectors.where(is_complete(F.col(column))).select(F.col(column).alias("v"))
    dims = usable.agg(F.max(F.size("v"))).first()[0]
    if not dims:
        return None
    whole = F.transform("v", lambda c: F.floor(SCALE * c.cast("double")) + SHIFT)
    padded = F.concat(whole, F.array_repeat(F.lit(SHIFT).cast("long"), F.lit(dims) - F.size("v")))
    # Each distinct vector counts once, so that copies don't pull the components towards themselves.
    fit = materialize(usable.select(padded.alias("x")).distinct(), "whitening-fit")
    counts = summed(fit, dims, lambda x: np.vstack([x.sum(axis=0), np.full(dims, len(x))]), "long")
    sums, n = counts[0], int(counts[1, 0])

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    trace = summed(fit, dims, lambda x: (centred(x) ** 2).sum(axis=0), "double").sum() / n

    def product(columns: np.ndarray) -> np.ndarray:
        return summed(fit, dims, lambda x: centred(x).T @ (centred(x) @ columns), "double") / n

    values, found = leading_eigenpairs(product, dims, components)
    varied = values > NO_VARIANCE * max(values[0], np.finfo(float).tiny)
    values, found = values[varied], found[:, varied]
    weights = found / np.sqrt(values)

    def spread(x: np.ndarray) -> np.ndarray:
        whitened = centred(x) @ weights
        return whitened.T @ whitened

    error = np.abs(summed(fit, dims, spread, "double") / n - np.eye(len(values))).max() if len(values) else 0.0
    discard(fit)
    return Whitening(n, sums, float(trace), values, found, float(error))


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """(vec_id, deviation, whitened) for each complete vector of ``vectors`` (vec_id, ``column``, ...).

    ``whitened`` lists the components, largest eigenvalue first; ``deviation``
    is the exact sum of squares of ``n * x - sums``, or null where that
    exceeds 64 bits. Rows whose vector is null or holds a null, NaN or infinite
    component are left out; repeated rows and rows without a vec_id stay. A
    shorter vector ends in zeros.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = model.deviations(whole_numbers(batch.column("vector"), SCALE, len(model.sums)) + SHIFT)
            whitened = (apart / model.n) @ model.weights
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63
            ends = np.arange(len(apart) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.record_batch({
                "vec_id": batch.column("vec_id"), "deviation": pa.array((apart * apart).sum(axis=1), mask=~fits),
                "whitened": pa.ListArray.from_arrays(ends, whitened.ravel()),
            })

    usable = vectors.where(is_complete(F.col(column))).select("vec_id", F.col(column).alias("vector"))
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return usable.mapInArrow(project, f"vec_id {id_type}, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding along the leading components, one row for each, with the fit's quality."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*(F.lit(float(e / model.trace)) for e in model.values)) if len(model.values) else F.array().cast("array<double>")
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
