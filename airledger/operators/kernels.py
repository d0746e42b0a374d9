"""The NumPy routines that run inside tasks, each on a piece of bounded size.

The module is sent along with the tasks, so executors need not have the package installed.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def link_to_first_nodes(
    edges: Iterable[pd.DataFrame], edges_per_batch: int
) -> Iterator[pd.DataFrame]:
    """Turn each batch of edges into stars that connect the same nodes.

    Edges come as ``a``, ``b``, ``rank_a`` and ``rank_b``. In a star, every node ``a`` has one edge
    to the node ``b`` of least ``rank_b`` that the batch connects it with.
    """
    batch = []
    for piece in edges:
        batch.append(piece)
        if sum(map(len, batch)) >= edges_per_batch:
            yield _build_star_edges(pd.concat(batch))
            batch = []
    if batch:
        yield _build_star_edges(pd.concat(batch))


def _build_star_edges(edges: pd.DataFrame) -> pd.DataFrame:
    ends = edges[["a", "b"]].to_numpy()
    ranks = edges[["rank_a", "rank_b"]].to_numpy()
    by_node = pd.Series(ranks.ravel(), index=ends.ravel())
    by_node = by_node[~by_node.index.duplicated()].sort_values()
    nodes = by_node.index
    a = nodes.get_indexer(edges["a"])
    b = nodes.get_indexer(edges["b"])
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, above := root[root]):
            root = above
        apart = root[a] != root[b]
        a, b = root[a[apart]], root[b[apart]]
    return pd.DataFrame(
        {"a": nodes, "b": nodes[root], "rank_b": by_node.to_numpy()[root]}
    )


def resample_paths(paths: pa.ListArray, count: int) -> pa.ListArray:
    """For lists of positions, ``count`` points at equal distances along each whole path.

    A point is three numbers, its place on the unit sphere, where means and distances hold across
    the date line. A path without any position gives null.
    """
    points = paths.flatten()
    north, east = (
        np.radians(points.field(name).to_numpy()) for name in ("latitude", "longitude")
    )
    places = np.stack(
        (np.cos(north) * np.cos(east), np.cos(north) * np.sin(east), np.sin(north))
    )

    def resampled(path: np.ndarray) -> np.ndarray | None:
        if not path.size:
            return None
        flown = np.r_[0, np.cumsum(np.linalg.norm(np.diff(path), axis=0))]
        marks = np.linspace(0, flown[-1], count)
        return np.column_stack([np.interp(marks, flown, axis) for axis in path]).ravel()

    ends = np.cumsum(paths.value_lengths().to_numpy())
    return pa.array(
        map(resampled, np.split(places, ends, axis=1)[:-1]), pa.list_(pa.float64())
    )


def simplify_lines(lines: pa.ListArray, tolerance: float) -> pa.ListArray:
    """Douglas-Peucker for lists of points with a ``longitude`` and a ``latitude``.

    All segments of all lines are split in the same pass, so the loop runs once per level of the
    recursion and not once per point.
    """
    points = lines.flatten()
    x, y = (points.field(name).to_numpy() for name in ("longitude", "latitude"))
    offsets = lines.offsets.to_numpy() - lines.offsets[0].as_py()
    kept = np.zeros(len(points), dtype=bool)
    kept[offsets[:-1]] = kept[offsets[1:] - 1] = True

    inner = np.flatnonzero(~kept)
    line = np.searchsorted(offsets, inner, side="right")
    start, end = offsets[line - 1], offsets[line] - 1
    while len(inner):
        run_x = x[end] - x[start]
        run_y = y[end] - y[start]
        off_x = x[inner] - x[start]
        off_y = y[inner] - y[start]
        length = run_x**2 + run_y**2
        along = np.clip(
            (off_x * run_x + off_y * run_y) / np.where(length > 0, length, 1), 0, 1
        )
        error = np.hypot(off_x - along * run_x, off_y - along * run_y)

        opens = np.r_[True, start[1:] != start[:-1]]
        firsts = np.flatnonzero(opens)
        segment = np.cumsum(opens) - 1
        worst = np.maximum.reduceat(error, firsts)[segment]
        split = np.minimum.reduceat(np.where(error == worst, inner, len(x)), firsts)[
            segment
        ]
        kept[split[worst > tolerance]] = True

        start = np.where(inner > split, split, start)
        end = np.where(inner < split, split, end)
        undecided = (worst > tolerance) & (inner != split)
        inner = inner[undecided]
        start = start[undecided]
        end = end[undecided]

    kept_before = np.r_[0, np.cumsum(kept)].astype(np.int32)
    return pa.ListArray.from_arrays(kept_before[offsets], points.filter(kept))
