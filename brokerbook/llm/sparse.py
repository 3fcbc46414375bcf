"""Compressed sparse row (CSR) matrices, with multiplication by Gustavson's row-wise algorithm (1978)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from brokerbook.llm.arrays import (
    sizes_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
)

# Target number of scalar multiplications per block, which bounds the working memory needed on top of the result.
BLOCK_PRODUCTS = 1 << 16


@dataclass(frozen=True)
class CsrMatrix:
    """A CSR matrix. Row ``i`` holds entries ``starts[i]:starts[i + 1]``, with ``columns`` in ascending order."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def incidence(
        cls, starts: np.ndarray, columns: np.ndarray, width: int
    ) -> CsrMatrix:
        """Create an incidence matrix with a 1 at each of the given positions."""
        return cls(starts, columns, np.ones(len(columns), np.int32), width)

    @property
    def height(self) -> int:
        """The number of rows."""
        return len(self.starts) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each entry."""
        return owners(self.starts)

    def transposed(self) -> CsrMatrix:
        """Return the transpose."""
        order = np.argsort(self.columns, kind="stable")
        starts = sizes_to_offsets(np.bincount(self.columns, minlength=self.width))
        return CsrMatrix(starts, self.rows()[order], self.values[order], self.height)

    def __matmul__(self, other: CsrMatrix) -> CsrMatrix:
        """Return the matrix product, computing each row as a linear combination of the rows of ``other``."""
        if self.width != other.height:
            raise ValueError(
                f"cannot multiply {self.width} columns by {other.height} rows"
            )
        product_counts = np.diff(other.starts)[self.columns]
        product_offsets = sizes_to_offsets(product_counts)[self.starts]
        block_starts = (
            np.flatnonzero(run_start_mask(product_offsets[:-1] // BLOCK_PRODUCTS))
            if self.height
            else [0]
        )

        def multiply_block(
            start_row: int, end_row: int
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            left_entries = slice(self.starts[start_row], self.starts[end_row])
            right_entries = concat_ranges(
                other.starts[self.columns[left_entries]], product_counts[left_entries]
            )
            rows = owners(product_offsets[start_row : end_row + 1])
            columns = other.columns[right_entries]
            products = (
                np.repeat(self.values[left_entries], product_counts[left_entries])
                * other.values[right_entries]
            )
            # Sort instead of using a dense accumulator, so that a whole block of rows can be summed at once.
            flat_idx = rows * other.width + columns
            order = np.argsort(flat_idx, kind="stable")
            run_starts = np.flatnonzero(run_start_mask(flat_idx[order]))
            sums = np.add.reduceat(products[order], run_starts)
            unique_idx = order[run_starts]
            return (
                np.bincount(rows[unique_idx], minlength=end_row - start_row),
                columns[unique_idx],
                sums,
            )

        blocks = [
            multiply_block(start_row, end_row)
            for start_row, end_row in pairwise([*block_starts, self.height])
        ]
        sizes, columns, values = map(np.concatenate, zip(*blocks))
        return CsrMatrix(sizes_to_offsets(sizes), columns, values, other.width)
