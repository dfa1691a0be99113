"""Vector column helpers, and a row-block matrix for iterative algorithms that scan a table many times."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.sources.scratch import materialize

_CELLS_PER_BLOCK = 1 << 13
_NARROW_TYPES = ("int8", "int16", "int32")

# Number of blocks processed at a time, small enough to fit in the CPU cache after upcasting.
_BLOCKS_PER_PASS = 16

# A double represents every integer up to this value exactly.
_MAX_EXACT_FLOAT = 2.0**52

# Maps each NumPy compute dtype to its Spark type and the Spark type used to aggregate partial sums.
_SPARK_TYPES = {"float64": ("double", "double"), "int64": ("bigint", "decimal(38, 0)")}


def quantise(vector: Column | str, scale: int, offset: int = 0) -> Column:
    """Map each entry c to the long floor(scale * c) + offset, or null if c is null, non-finite or scales past 2^52."""

    def quantise_entry(entry: Column) -> Column:
        return F.when(
            F.abs(entry) < _MAX_EXACT_FLOAT / scale, F.floor(entry * scale) + offset
        )

    return F.transform(vector, lambda entry: quantise_entry(entry.cast("double")))


def has_entries_below(vector: Column | str, bound: float = inf) -> Column:
    """Return whether a vector is non-empty and every entry is a number with magnitude below `bound`. Never null."""
    in_range = F.forall(vector, lambda entry: (entry < bound) & (entry > -bound))
    return ((F.array_size(vector) > 0) & in_range).eqNullSafe(True)


@dataclass(frozen=True)
class VectorSpace:
    """The set of vectors with `dimension` entries, each of magnitude below `bound`. Tasks process them as `dtype`."""

    dimension: int
    dtype: str = "float64"
    bound: float = inf

    def holds(self, vector: Column | str) -> Column:
        """Return whether a vector is in the space. False if it is null or has a null or non-finite entry."""
        return has_entries_below(vector, self.bound) & (
            F.array_size(vector) == self.dimension
        )

    def members(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the `holds` mask for a batch of vectors, and a matrix with one row per valid vector."""
        is_valid = pc.list_value_length(vectors).fill_null(0).to_numpy() == max(
            self.dimension, 1
        )
        rows = (
            vectors.filter(is_valid)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, max(self.dimension, 1))
        )
        in_range = ((rows < self.bound) & (rows > -self.bound)).all(axis=1) & (
            self.dimension > 0
        )
        is_valid[is_valid] = in_range
        return is_valid, rows[in_range, : self.dimension].astype(self.dtype)


@dataclass(frozen=True)
class RowBlocks:
    """A distributed matrix with any number of rows, stored as small blocks, each in the narrowest lossless dtype.

    Integers are stored relative to their block's midpoint, so a shared offset takes no space. Scans pass the blocks
    directly to NumPy. Blocks are materialized in shared scratch storage, so a retried task can read them again.
    """

    space: VectorSpace
    blocks: DataFrame

    @classmethod
    def write(
        cls, df: DataFrame, vector: Column | str, space: VectorSpace
    ) -> RowBlocks:
        """Materialize the vectors in `df` that belong to `space` as a row-block matrix."""
        rows_per_block = max(_CELLS_PER_BLOCK // max(space.dimension, 1), 1)

        def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, rows = space.members(batch[0])
                if blocks := [
                    _downcast_block(rows[i : i + rows_per_block])
                    for i in range(0, len(rows), rows_per_block)
                ]:
                    yield pa.RecordBatch.from_pylist(
                        [
                            {
                                "kind": cells.dtype.str,
                                "cells": cells.tobytes(),
                                "base": base,
                            }
                            for cells, base in blocks
                        ]
                    )

        schema = f"kind string, cells binary, base {_SPARK_TYPES[space.dtype][0]}"
        return cls(
            space,
            materialize(
                df.select(vector).toDF("vector").mapInArrow(pack_rows, schema), "rows"
            ),
        )

    def total(self, sum_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Evaluate `sum_fn` over the whole matrix in one scan. `sum_fn` must be a sum over its input rows.

        Each task sums its own blocks, then a shuffle aggregates per cell. Integer results are exact Python ints.
        """
        dimension = self.space.dimension
        dtype = self.space.dtype
        zero_value = sum_fn(np.empty((0, dimension), dtype))

        def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = zero_value
            for batch in batches:
                for i in range(0, len(batch), _BLOCKS_PER_PASS):
                    total = total + sum_fn(
                        _upcast_blocks(batch[i : i + _BLOCKS_PER_PASS], dtype).reshape(
                            -1, dimension
                        )
                    )
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

        value_type, sum_type = _SPARK_TYPES[dtype]
        partial_sums = self.blocks.mapInArrow(
            sum_blocks, f"cell bigint, value {value_type}"
        )
        sums = (
            partial_sums.groupBy("cell")
            .agg(F.sum(F.col("value").cast(sum_type)))
            .collect()
        )
        python_type = float if dtype == "float64" else int
        total = np.zeros(zero_value.size, float if python_type is float else object)
        for cell, value in sums:
            total[cell] = python_type(value)
        return total.reshape(zero_value.shape)


def _downcast_block(block: np.ndarray) -> tuple[np.ndarray, np.number]:
    """Return cells in the narrowest lossless dtype and a base, such that `cells + base` equals the block exactly."""
    midpoint = block.min() // 2 + block.max() // 2
    zero = block.dtype.type(0)
    with np.errstate(all="ignore"):
        for dtype, base in [
            *((dtype, midpoint) for dtype in _NARROW_TYPES),
            ("float32", zero),
        ]:
            cells = (block - base).astype(dtype)
            if (cells.astype(block.dtype) + base == block).all():
                return cells, base
    return block, zero


def _upcast_blocks(blocks: pa.RecordBatch, dtype: str) -> np.ndarray:
    cells = map(np.frombuffer, blocks["cells"].to_pylist(), blocks["kind"].to_pylist())
    return np.concatenate(
        [
            values.astype(dtype) + base
            for values, base in zip(cells, blocks["base"].to_numpy())
        ]
    )
