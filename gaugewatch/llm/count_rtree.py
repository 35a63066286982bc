"""An R-tree over count vectors that generates candidate pairs for a set similarity join.

Each set's tokens are hashed into buckets, and the bucket counts form a point. The overlap of two
sets is at most the sum of their element-wise minima. The upper corners of two bounding boxes give
that bound for all their points, so a self-join of the tree can prune whole pairs of subtrees. It
also prunes pairs within one clique, a group of sets already known to be similar.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
_PAIRS_PER_BATCH = 4096


class Boxes(NamedTuple):
    """Bounding boxes of sets: block, clique and size ranges, plus the upper corner (``counts``)."""

    first_block: np.ndarray
    first_clique: np.ndarray
    smallest: np.ndarray
    last_block: np.ndarray
    last_clique: np.ndarray
    largest: np.ndarray
    counts: np.ndarray

    def parents(self) -> "Boxes":
        """Build the parent level, with one bounding box per ``_FAN_OUT`` consecutive boxes."""
        starts = np.arange(0, len(self.counts), _FAN_OUT)
        lower_bounds = [np.minimum.reduceat(field, starts) for field in self[:3]]
        return Boxes(
            *lower_bounds, *(np.maximum.reduceat(field, starts) for field in self[3:])
        )


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold_pct: float
) -> np.ndarray:
    """Check for Jaccard similarity >= ``threshold_pct``, avoiding division so ties are exact."""
    return 100 * overlap >= threshold_pct * (size_sum - overlap)


def find_candidate_pairs(
    block_ids: np.ndarray,
    min_sizes: np.ndarray,
    max_sizes: np.ndarray,
    counts: np.ndarray,
    threshold_pct: int,
    clique_ids: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of unique index pairs that share a block and could meet the threshold.

    Entries in the same clique are not paired. A clique id of 0 means no clique.
    """
    clique_ids = np.zeros_like(block_ids) if clique_ids is None else clique_ids
    order = np.lexsort((counts[:, 0], max_sizes, clique_ids, block_ids))
    leaf_fields = (
        block_ids,
        clique_ids,
        min_sizes,
        block_ids,
        clique_ids,
        max_sizes,
        counts,
    )
    levels = [Boxes(*(field[order] for field in leaf_fields))]
    while len(levels[-1].counts) > 1:
        levels.append(levels[-1].parents())
    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, left, right = stack.pop()
        boxes = levels[height]
        mask = (right < len(boxes.counts)) & (left <= right if height else left < right)
        left, right = left[mask], right[mask]
        mask = boxes.last_block[left] >= boxes.first_block[right]
        left, right = left[mask], right[mask]
        min_clique = np.minimum(boxes.first_clique[left], boxes.first_clique[right])
        max_clique = np.maximum(boxes.last_clique[left], boxes.last_clique[right])
        mask = (min_clique < max_clique) | (min_clique == 0)
        left, right = left[mask], right[mask]
        max_overlap = np.minimum(boxes.counts[left], boxes.counts[right]).sum(axis=1)
        max_overlap = np.minimum(
            max_overlap, np.minimum(boxes.largest[left], boxes.largest[right])
        )
        mask = meets_jaccard_threshold(
            max_overlap, boxes.smallest[left] + boxes.smallest[right], threshold_pct
        )
        left, right = left[mask], right[mask]
        if height:
            for start in range(0, len(left), _PAIRS_PER_BATCH):
                batch_slice = slice(start, start + _PAIRS_PER_BATCH)
                left_children = left[batch_slice, None] * _FAN_OUT + left_child
                right_children = right[batch_slice, None] * _FAN_OUT + right_child
                stack.append(
                    (height - 1, left_children.ravel(), right_children.ravel())
                )
        elif len(left):
            yield order[left], order[right]
