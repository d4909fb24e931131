"""Feature vectors (points) for preprocessed rows, and distributed reductions to small arrays.

A point has one dimension per numeric feature, followed by one one-hot dimension (a slot) per known
category. It is stored as its numeric values and the index of each text feature's active slot.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from escale.functions.literals import literal, nested_literal

# Number of partial sums merged by a single task or by the driver.
FAN_IN = 8
_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Points:
    """A batch of points. `active` holds vector indices, or `width` where no slot is set."""

    numeric: np.ndarray
    active: np.ndarray
    width: int

    def __len__(self) -> int:
        return len(self.numeric)

    def __getitem__(self, rows) -> "Points":
        return Points(self.numeric[rows], self.active[rows], self.width)

    def blocks(self, size: int) -> Iterator["Points"]:
        """Split the points into blocks so that intermediate arrays fit in the CPU cache."""
        return (self[start : start + size] for start in range(0, len(self), size))

    def squared_distances(self, other: "Points") -> np.ndarray:
        """Return squared distances from `self` (rows) to `other`. All categories must be known."""
        left = self.numeric.astype(np.float32)
        right = other.numeric.astype(np.float32)
        sq_distances = left @ (-2 * right.T)
        sq_distances += np.square(left).sum(axis=1)[:, None]
        sq_distances += np.square(right).sum(axis=1)
        n_mismatches = np.zeros(sq_distances.shape, dtype=np.uint8)
        index_dtype = np.min_scalar_type(self.width)
        for left_slots, right_slots in zip(self.active.T, other.active.T):
            n_mismatches += (
                left_slots.astype(index_dtype)[:, None]
                != right_slots.astype(index_dtype)
            ).view(np.uint8)
        # The one-hot encodings of two different categories differ in two slots.
        sq_distances += 2 * n_mismatches
        return np.abs(sq_distances, out=sq_distances)

    def dot(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the points by a matrix with `width` rows. All categories must be known."""
        product = self.numeric.astype(matrix.dtype) @ matrix[: self.numeric.shape[1]]
        for indices in self.active.T:
            product += matrix[indices]
        return product

    def weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return weighted sums of the points, with one column per column of `weights`."""
        sums = np.zeros((self.width + 1, weights.shape[1]))
        sums[: self.numeric.shape[1]] = self.numeric.T @ weights
        for indices in self.active.T:
            np.add.at(sums, indices, weights)
        return sums[:-1]


@dataclass(frozen=True)
class FeatureLayout:
    """The preprocessed feature columns; `slots` maps each slot column to its cardinality."""

    continuous: tuple[str, ...]
    flags: tuple[str, ...]
    slots: Mapping[str, int]

    @property
    def numeric(self) -> tuple[str, ...]:
        return self.continuous + self.flags

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.numeric, *self.slots)

    @property
    def width(self) -> int:
        """The number of dimensions in a feature vector."""
        return len(self.numeric) + sum(self.slots.values())

    def read(self, batch: pa.RecordBatch | pa.Table) -> Points:
        """Convert an Arrow batch of preprocessed rows to points."""
        numeric = np.empty((batch.num_rows, len(self.numeric)))
        active = np.empty((batch.num_rows, len(self.slots)), dtype=np.intp)
        for i, name in enumerate(self.numeric):
            numeric[:, i] = batch[name].to_numpy()
        for i, name in enumerate(self.slots):
            active[:, i] = batch[name].fill_null(sum(self.slots.values())).to_numpy()
        return Points(numeric, active + len(self.numeric), self.width)

    def projection(self, direction: np.ndarray) -> str:
        """Build the SQL expression for the dot product of a point with a fixed vector."""
        numeric_weights, slot_weights = np.split(direction, [len(self.numeric)])
        slot_weights_expr = nested_literal(slot_weights.tolist(), "array<double>")
        terms = [
            f"{name} * {literal(weight)}"
            for name, weight in zip(self.numeric, numeric_weights)
        ]
        return " + ".join(
            [
                *terms,
                *(f"coalesce({slot_weights_expr}[{name}], 0D)" for name in self.slots),
            ]
        )

    def with_vector(self, prepared_df: DataFrame) -> DataFrame:
        """Add the sparse MLlib feature column `vector`, unless it already exists."""
        if "vector" in prepared_df.columns:
            return prepared_df
        code_cols, slot_offset = {}, 0
        for name, cardinality in self.slots.items():
            # Declaring the cardinality in the metadata saves the encoder a scan of the data.
            nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": cardinality}}
            code = expr(f"coalesce({name} - {slot_offset}, {cardinality})")
            code_cols[f"_{name}_code"] = code.alias(
                f"_{name}_code", metadata=nominal_metadata
            )
            slot_offset += cardinality
        one_hot_cols = [f"_{name}_one_hot" for name in self.slots]
        encoded_df = prepared_df.select("*", *code_cols.values())
        if code_cols:
            encoder = OneHotEncoder(
                inputCols=list(code_cols), outputCols=one_hot_cols, handleInvalid="keep"
            )
            encoded_df = encoder.fit(encoded_df).transform(encoded_df)
        assembler = VectorAssembler(
            inputCols=[*self.numeric, *one_hot_cols], outputCol="vector"
        )
        return assembler.transform(encoded_df).drop(*code_cols, *one_hot_cols)


def repartition_deterministically(
    rows: DataFrame, n_rows: int, *keys: str, min_rows_per_task: int = 4_000
) -> DataFrame:
    """Repartition and sort so that row placement depends only on the keys and the row count.

    MLlib samples by partition and row position, so seeded runs are only reproducible on such input.
    """
    n_partitions = max(
        min(math.ceil(n_rows / min_rows_per_task), 8),
        math.ceil(n_rows / _ROWS_PER_TASK),
    )
    return rows.repartition(n_partitions, *keys).sortWithinPartitions(*keys)


def sum_over_batches(
    rows: DataFrame, aggregate_batch: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum per-batch arrays over all rows. Their shape must depend on the model, not on the data.

    Each task sums its own batches, and the partial sums are tree-aggregated on the executors.
    """
    sums_df = rows.mapInArrow(
        lambda batches: _sum_arrays(map(aggregate_batch, batches)), "total binary"
    )
    n_partitions = rows.rdd.getNumPartitions()
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        sums_df = sums_df.repartition(n_partitions).mapInArrow(
            _merge_partial_sums, "total binary"
        )
    return sum(_decode(total) for total in sums_df.toArrow()["total"])


def _sum_arrays(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = np.asarray(sum(arrays))
    buffer = io.BytesIO()
    # Downcast counts to the smallest dtype that fits to reduce the serialised size.
    is_counts = total.dtype.kind == "i" and total.min() >= 0
    np.save(
        buffer, total.astype(np.min_scalar_type(total.max())) if is_counts else total
    )
    yield pa.record_batch({"total": [buffer.getvalue()]})


def _merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sum_arrays(_decode(total) for batch in batches for total in batch["total"])


def _decode(payload: pa.BinaryScalar) -> np.ndarray:
    values = np.load(io.BytesIO(payload.as_py()))
    return values.astype(np.int64) if values.dtype.kind == "u" else values
