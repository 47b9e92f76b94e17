"""Executor-side computation of label histograms over sparse rows.

A histogram has one column, or *cell*, per bin of each feature, plus a final column of totals. Its
rows hold the weight of each class or, for regression, the weighted sums of 1, label and label^2.
Input rows store only non-default cells. Each feature's default cell is derived by subtraction.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

# Number of rows aggregated at a time, small enough to keep their cells in the CPU cache.
CHUNK_ROWS = 2048
# For small integer labels, all three sums are packed into one 64-bit word and added at once.
_WEIGHT_BITS, _LABEL_BITS = 14, 7
_SUM_BIT_WIDTHS = _WEIGHT_BITS + _LABEL_BITS * np.arange(3)[:, None]
_SHIFTS = _SUM_BIT_WIDTHS.cumsum(axis=0) - _SUM_BIT_WIDTHS
_MASKS = 2**_SUM_BIT_WIDTHS - 1


def compute_quantile_thresholds(
    values: Sequence[float], counts: Sequence[int], max_bins: int
) -> list[float]:
    """Return midpoints between ascending values that give roughly equal-frequency bins."""
    rows_per_bin = sum(counts) / max_bins
    cumulative_count = 0
    thresholds = []
    for lower, upper, count, next_count in zip(values, values[1:], counts, counts[1:]):
        cumulative_count += count
        if len(
            values
        ) <= max_bins or cumulative_count + next_count / 2 > rows_per_bin * (
            len(thresholds) + 1
        ):
            thresholds.append((lower + upper) / 2)
    return thresholds


class Bins:
    """Histogram cell layout, built from each feature's thresholds and default value."""

    def __init__(
        self, features: Sequence[tuple[Sequence[float], float]], n_classes: int
    ) -> None:
        bins_per_feature = [len(thresholds) + 1 for thresholds, _ in features]
        self.n_classes = n_classes
        self.width = len(features)
        self.shape = (n_classes or 3, sum(bins_per_feature) + 1)
        self.cell_type = np.min_scalar_type(sum(bins_per_feature))
        self.starts = np.cumsum([0, *bins_per_feature[:-1]])
        self.slots = np.repeat(range(self.width), bins_per_feature)
        self.limits = np.concatenate(
            [[*thresholds, np.finfo(float).max] for thresholds, _ in features]
        )
        self.usual = self._find(
            np.arange(self.width), np.array([value for _, value in features])
        )

    def _find(
        self, feature_indices: np.ndarray, values: np.ndarray | float
    ) -> np.ndarray:
        # Complex numbers sort by their real part first, so one binary search covers all features.
        return np.searchsorted(
            self.slots + 1j * self.limits, feature_indices + 1j * values
        )

    def listed(
        self, feature_indices: pa.ListArray, values: pa.ListArray
    ) -> tuple[bytes, bytes]:
        """Bin sparse rows and return the number of stored cells per row and their indices."""
        row_indices = np.repeat(
            np.arange(len(feature_indices)), feature_indices.value_lengths().to_numpy()
        )
        flat_indices = feature_indices.flatten().to_numpy()
        flat_values = np.asarray_chkfinite(values.flatten())
        zero_cells = np.append(self._find(np.arange(self.width), 0.0), len(self.slots))
        cells = np.tile(zero_cells.astype(self.cell_type), (len(feature_indices), 1))
        cells[row_indices, flat_indices] = self._find(flat_indices, flat_values)
        is_stored = cells != np.append(self.usual, 0).astype(self.cell_type)
        return (
            is_stored.sum(axis=1, dtype=np.int32).tobytes(),
            cells[is_stored].tobytes(),
        )

    def pack(self, histogram: np.ndarray) -> bytes:
        return pa.compress(histogram.tobytes(), "lz4", asbytes=True)

    def merge(self, compressed_histograms: Iterable[bytes]) -> np.ndarray:
        total = np.zeros(self.shape)
        for compressed in compressed_histograms:
            total += np.frombuffer(
                pa.decompress(compressed, total.nbytes, "lz4")
            ).reshape(self.shape)
        return total

    def weight(self, sums: np.ndarray) -> np.ndarray:
        return sums.sum(axis=0) if self.n_classes else sums[0]

    def best_split(self, histogram: np.ndarray) -> tuple[int, float, np.ndarray]:
        """Return the best split's last left cell, variance or Gini gain, and left-child sums."""
        totals = histogram[:, -1:]
        cells = histogram[:, :-1].copy()
        cells[:, self.usual] = totals - np.add.reduceat(cells, self.starts, axis=1)
        left_sums = cells.cumsum(axis=1) - totals * self.slots
        total_weight = self.weight(totals)
        left_weight = self.weight(left_sums)
        stat_rows = slice(None) if self.n_classes else slice(1, 2)
        numerators = np.square(
            left_sums[stat_rows] * total_weight - totals[stat_rows] * left_weight
        ).sum(axis=0)
        denominators = left_weight * (total_weight - left_weight) * total_weight**2
        gains = np.divide(
            numerators,
            denominators,
            out=np.zeros_like(numerators),
            where=denominators > 0,
        )
        best_cell = int(gains.argmax())
        return best_cell, float(gains[best_cell]), left_sums[:, best_cell]

    def outcome(self, sums: np.ndarray) -> tuple[float, float]:
        """Compute a node's prediction and impurity from its sums."""
        means = sums / max(self.weight(sums), 1)
        if self.n_classes:
            return float(means.argmax()), float(1 - np.square(means).sum())
        return float(means[1]), float(means[2] - means[1] ** 2)


def _pack_label_stats(labels: np.ndarray) -> np.ndarray | None:
    """Bit-pack each row's 1, label and label^2, if all labels are small non-negative integers."""
    int_labels = labels.clip(0, 2**_LABEL_BITS - 1).astype(np.int64)
    if (int_labels != labels).any():
        return None
    return (
        np.stack([np.ones_like(int_labels), int_labels, int_labels**2]) << _SHIFTS
    ).sum(axis=0)


class Block:
    """In-memory binned rows, stored by row for histograms and by feature for applying splits."""

    def __init__(self, bins: Bins, labels: bytes, lengths: bytes, cells: bytes) -> None:
        self.bins = bins
        self.labels = np.frombuffer(labels)
        self.words = None if bins.n_classes else _pack_label_stats(self.labels)
        self.lengths = np.frombuffer(lengths, np.int32).astype(np.int64)
        n_rows = len(self.labels)
        stored_cells = np.frombuffer(cells, bins.cell_type)
        offsets = np.append(0, self.lengths.cumsum()) * stored_cells.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(cells)]
        self.by_row = pa.Array.from_buffers(pa.large_binary(), n_rows, buffers)
        self.by_slot = np.empty((bins.width + 1, n_rows), bins.cell_type)
        self.by_slot[:-1] = bins.usual.astype(bins.cell_type)[:, None]
        feature_indices = np.append(bins.slots, bins.width).astype(bins.cell_type)[
            stored_cells
        ]
        self.by_slot[
            feature_indices, np.arange(n_rows, dtype=np.int32).repeat(self.lengths)
        ] = stored_cells

    def goes_left(self, row_indices: np.ndarray, split_cell: int) -> np.ndarray:
        return self.by_slot[self.bins.slots[split_cell]].take(row_indices) <= split_cell

    def histogram(self, row_indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        total = np.zeros(self.bins.shape)
        n_cells = self.bins.shape[1]
        for start in range(0, len(row_indices), CHUNK_ROWS):
            chunk = row_indices[start : start + CHUNK_ROWS]
            lengths = self.lengths[chunk]
            label = self.labels[chunk]
            weight = weights[chunk] * 1.0
            cell_buffer = self.by_row.take(chunk).buffers()[2]
            cells = np.frombuffer(
                cell_buffer, self.bins.cell_type, lengths.sum()
            ).astype(np.intp)
            if self.bins.n_classes:
                cells += (label.astype(np.intp) * n_cells).repeat(lengths)
                np.add.at(total.ravel(), cells, weight.repeat(lengths))
            elif self.words is not None and weight.sum() < 2**_WEIGHT_BITS:
                packed_sums = np.zeros(n_cells, np.int64)
                np.add.at(
                    packed_sums,
                    cells,
                    (self.words[chunk] * weights[chunk]).repeat(lengths),
                )
                total += (packed_sums >> _SHIFTS) & _MASKS
            else:
                for stat_row, increments in zip(
                    total, (weight, weight * label, weight * label**2)
                ):
                    np.add.at(stat_row, cells, increments.repeat(lengths))
        return total
