"""Tests for the histogram totals that tasks emit during tree training."""

from types import SimpleNamespace

import numpy as np
import pytest

from starcast.boosting import growth
from starcast.boosting.rows import _sum_sparse_totals, _encode_sparse_totals
from starcast.boosting.settings import TreeSettings


def test_sparse_encoding_is_lossless_and_uses_under_two_bytes_per_small_count():
    edge_cases = [0, 1, 255, 256, 65_535, 65_536, -1, 0.5, -0.25, 1e300, 2.0**-40]
    totals = np.append(np.arange(10_000) % 200, edge_cases)
    encoded = _encode_sparse_totals(totals, 3)
    merged_totals = _sum_sparse_totals(
        len(totals) + 3, [row.values() for row in encoded.to_pylist()] * 2
    )
    assert merged_totals.tolist() == [0, 0, 0, *(2 * totals)]
    assert encoded.nbytes < 2 * len(totals)


@pytest.mark.parametrize("row_share", [0.4, 0.7])
def test_joint_histograms_reduce_updates_and_yield_exact_per_feature_totals(
    monkeypatch, row_share
):
    def add_at_spy(array, indices, values):
        update_counts.append(len(indices))
        np.add.at(array, indices, values)

    rng = np.random.default_rng(1)
    bin_counts = [33, 33, 31, 12, 11, 9, 5, 3, 3, 3]
    update_counts = []
    codes = np.array(
        [rng.integers(num_bins, size=2000) for num_bins in bin_counts], np.uint8
    )
    keys = rng.integers(2**64, size=2000, dtype=np.uint64)
    residuals = rng.integers(-16, 16, 2000) / 4
    settings = TreeSettings(row_share=row_share)
    aggregator = growth.TreeBatch(
        settings, [np.arange(n - 1.0) for n in bin_counts], range(20)
    ).histograms()
    monkeypatch.setattr(
        growth,
        "np",
        SimpleNamespace(**vars(np) | {"add": SimpleNamespace(at=add_at_spy)}),
    )
    totals = np.zeros(aggregator.task_size)
    aggregator.add(totals, keys, codes, residuals)
    assert sum(update_counts) < 0.4 * (20 * 6 * row_share * 2000)

    for tree_index, tree_histograms in enumerate(
        aggregator.finish(totals).reshape(20, 6, 33, 2)
    ):
        multiplier, features = growth.draw(settings, tree_index, len(bin_counts))
        sampled = growth.is_drawn(keys, multiplier, row_share)
        for histogram, bins in zip(
            tree_histograms, codes[features][:, sampled], strict=True
        ):
            assert (
                histogram.T
                == [
                    np.bincount(bins, minlength=33),
                    np.bincount(bins, residuals[sampled], 33),
                ]
            ).all()


def test_sampling_skips_rows_outside_aggregated_nodes(monkeypatch):
    rng = np.random.default_rng(2)
    call_sizes = []
    is_drawn = growth.is_drawn
    codes = rng.integers(1, 11, (1, 2000), np.uint8)
    keys = rng.integers(2**64, size=2000, dtype=np.uint64)
    residuals = 4.0 * (codes[0] == 10)
    batch = growth.TreeBatch(TreeSettings(), [np.arange(10.0)], range(1))

    def compute_totals(aggregator):
        task_totals = np.zeros(aggregator.task_size)
        aggregator.add(task_totals, keys, codes, residuals)
        return aggregator.finish(task_totals)

    batch.split(compute_totals(batch.histograms()))
    monkeypatch.setattr(
        growth,
        "is_drawn",
        lambda k, *args: call_sizes.append(len(k)) or is_drawn(k, *args),
    )
    mask = (codes[0] == 10) & is_drawn(keys, growth.draw(batch.settings, 0, 1)[0], 0.7)
    assert compute_totals(batch.histograms()).reshape(-1, 2).sum(axis=0).tolist() == [
        mask.sum(),
        4 * mask.sum(),
    ]
    assert call_sizes == [(codes[0] == 10).sum()]
