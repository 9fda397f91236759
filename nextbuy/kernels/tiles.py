"""The exact best matches of a batch of queries among items that pass by in tiles.

A tile holds items of similar direction and length. The cone around them bounds their scores, so a query skips every
tile that can't reach its k-th best score so far. How well the tiles are chosen affects the time, never the result.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from nextbuy.kernels.arrays import groups, ragged, to_matrix
from nextbuy.kernels.best_matches import item_block, leaders

# Starts a pass over some tiles.
Tiles = Callable[[], Iterable[dict]]

_QUERIES_AT_ONCE = 256
_CANDIDATES_AT_ONCE = 1 << 12
_REFINEMENTS = 4
# Directions rounded to whole multiples of one part in so many have exact products in single precision.
_GRID = 2048


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors at length 1 in single precision, or zero, and their lengths."""
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))
    return (
        np.divide(
            vectors,
            np.where(lengths > 0, lengths, 1)[:, None],
            np.empty(vectors.shape, np.float32),
        ),
        lengths,
    )


def nearest_centres(vectors: np.ndarray, centres: np.ndarray | None) -> np.ndarray:
    """The number of the centre that is closest to each vector in direction; 0 without centres.

    The products are exact, so a task that runs again on another machine sends its rows to the same cells.
    """
    if centres is None:
        return np.zeros(len(vectors), np.int64)
    pieces = np.split(vectors, range(_QUERIES_AT_ONCE, len(vectors), _QUERIES_AT_ONCE))
    across = np.rint(_GRID * centres).T
    return np.concatenate(
        [
            (np.rint(_GRID * _directions(piece)[0]) @ across).argmax(axis=1)
            for piece in pieces
        ]
    )


def sample_centres(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` directions that the vectors of a sample gather around, by spherical k-means."""
    points, _ = _directions(sample)
    centres = points[np.random.default_rng(0).choice(len(points), count, replace=False)]
    for _ in range(_REFINEMENTS):
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest_centres(points, centres), points)
        centres, _ = _directions(sums)
    return centres


def item_tiles(items: pa.Table, k: int, most: int) -> Iterator[dict]:
    """Cut a cell's items into tiles of at ``most`` so many, and wherever their length has halved.

    A tile's items are ordered by their ``cosines`` with its ``axis``, from the edge of the cone inwards.
    """
    ids, vectors, lengths = item_block(items, k)
    start = 0
    while start < len(ids):
        halved = np.searchsorted(-lengths, -lengths[start] / 2, side="right")
        tile = slice(start, min(start + most, max(halved, 3 * start + k)))
        directions, _ = _directions(vectors[tile])
        (axis,), _ = _directions(directions.sum(axis=0, keepdims=True))
        cosines = np.where(lengths[tile] > 0, directions @ axis, 1).astype(np.float64)
        inwards = start + np.argsort(cosines)
        yield {
            "axis": axis.tobytes(),
            "cosines": np.sort(cosines).tobytes(),
            "longest": float(lengths[start]),
            "ids": ids[inwards].tobytes(),
            "vectors": vectors[inwards].tobytes(),
            "dtype": vectors.dtype.str,
        }
        start = tile.stop


class _Standings:
    """The ``k`` best items that each query has met.

    A query's ``floor`` is the score that an item needs to get among them, as a multiple of the query's length.
    Every bound is widened by the rounding ``error`` of single precision.
    """

    def __init__(self, queries: np.ndarray, k: int, decimals: int | None):
        self._queries = queries
        self._k = k
        self._decimals = decimals
        self._directions, sizes = _directions(queries)
        self._is_zero = sizes == 0
        self._sizes = np.where(sizes > 0, sizes, 1)
        self._ties = (0 if decimals is None else 10.0**-decimals) / self._sizes
        self._error = 2 * (queries.shape[1] + 4) * float(np.finfo(np.float32).eps)
        self._numbers = np.arange(len(queries))
        self._floors = np.full(len(queries), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)

    def _depths(
        self, tile: dict, rows: slice | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The queries that a tile may improve, and how many of its items, from the edge on, can reach their floor.

        The angle between a query and an item is at least the difference of their angles with the axis.
        """
        cosines = np.clip(np.frombuffer(tile["cosines"]) - self._error, -1, 1)
        scale = tile["longest"] or 1.0
        floors = self._floors[rows]
        hopeful = np.flatnonzero(floors <= tile["longest"] * (1 + self._error))
        axis = np.frombuffer(tile["axis"], np.float32)
        numbers = self._numbers[rows][hopeful]
        few = 4 * len(hopeful) < len(floors)
        own = (
            self._directions[numbers] @ axis
            if few
            else (self._directions[rows] @ axis)[hopeful]
        )
        own = np.minimum(own.astype(np.float64) + self._error, 1)
        needed = np.clip(floors[hopeful], 0, scale) / scale - self._error
        innermost = own * needed + np.sqrt((1 - own**2) * (1 - needed**2))
        innermost[(needed <= 0) | (own >= needed)] = 1
        reached = np.flatnonzero(innermost >= cosines[0])
        reached = reached[np.argsort(innermost[reached])]
        return numbers[reached], np.searchsorted(
            cosines, innermost[reached], side="right"
        )

    def meet(
        self, tile: dict, rows: slice | np.ndarray, done: np.ndarray | None = None
    ) -> None:
        """Screen a tile's items in single precision, and let those that pass compete with their precise scores."""
        rows, depths = self._depths(tile, rows)
        if done is not None:
            new = ~np.isin(rows, done)
            rows, depths = rows[new], depths[new]
        if not len(rows):
            return
        ids = np.frombuffer(tile["ids"], np.int64)
        k = self._k
        vectors = np.frombuffer(tile["vectors"], tile["dtype"]).reshape(len(ids), -1)
        # Where all scores are zero, only the smallest ids can win.
        tied = self._is_zero[rows] | (tile["longest"] == 0)
        smallest = np.argsort(ids)[:k]
        owners = [np.repeat(rows[tied], len(smallest))]
        places = [np.tile(smallest, tied.sum())]
        rows = rows[~tied]
        depths = depths[~tied]
        scale = tile["longest"] or 1.0
        coarse = np.divide(
            vectors[: depths.max(initial=0)], scale, dtype=np.float64
        ).astype(np.float32)
        for first in range(0, len(rows), _QUERIES_AT_ONCE):
            some = rows[first : first + _QUERIES_AT_ONCE]
            depth = depths[first : first + _QUERIES_AT_ONCE].max()
            scores = (coarse[:depth] @ self._directions[some].T).T
            needed = self._floors[some] / scale - self._error
            hit = np.flatnonzero(scores.max(axis=1) >= needed)
            some, scores = some[hit], scores[hit]
            passed = scores >= np.maximum(needed[hit, None], -2).astype(np.float32)
            if len(crowded := np.flatnonzero(np.count_nonzero(passed, axis=1) > k)):
                kth = np.partition(scores[crowded], -k, axis=1)[:, -k]
                passed[crowded] &= (
                    scores[crowded]
                    >= (kth - self._ties[some[crowded]] / scale - self._error)[:, None]
                )
            found, columns = np.divmod(np.flatnonzero(passed), depth)
            owners.append(some[found])
            places.append(columns)
            if sum(map(len, owners)) > _CANDIDATES_AT_ONCE:
                self._admit(
                    np.concatenate(owners), np.concatenate(places), ids, vectors
                )
                owners, places = [], []
        if sum(map(len, owners)):
            self._admit(np.concatenate(owners), np.concatenate(places), ids, vectors)

    def _admit(
        self,
        owners: np.ndarray,
        places: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        pieces = [
            slice(first, first + _CANDIDATES_AT_ONCE)
            for first in range(0, len(owners), _CANDIDATES_AT_ONCE)
        ]
        scores = [
            (self._queries[owners[piece]] * vectors[places[piece]]).sum(axis=1)
            for piece in pieces
        ]
        rows = np.unique(owners)
        owners = np.concatenate([owners, np.repeat(rows, self._k)])
        ids = np.concatenate([ids[places], self.ids[rows].ravel()])
        scores = np.concatenate([*scores, self.scores[rows].ravel()])
        best, _ = leaders(owners, ids, scores, self._k, self._decimals)
        self.ids[rows], self.scores[rows] = ids[best].reshape(-1, self._k), scores[
            best
        ].reshape(-1, self._k)
        self._floors[rows] = (
            self.scores[rows, -1] / self._sizes[rows] - self._ties[rows]
        )


def running_matches(
    queries: pa.Table,
    tiles: Tiles,
    k: int,
    decimals: int | None,
    exhaustive: bool,
    near: Tiles | None = None,
) -> Iterator[pa.Table]:
    """Replace each query's ``vector`` by its best matches within its ``_group``, as ``best_matches`` does.

    The ``tiles`` of a query's ``_cells`` are searched first, and are taken from ``near`` if that is given. If
    ``exhaustive``, a second pass searches all other tiles that can still improve its list.
    """
    queries = queries.sort_by("_group")
    standings = _Standings(
        to_matrix(queries["vector"]).astype(np.float64, copy=False), k, decimals
    )
    spans, visitors, start = {}, {}, 0
    for (group,), rows in groups(queries.select(["_group", "_cells"]), ["_group"]):
        spans[group] = slice(start, start + len(rows))
        counts, cells = ragged(rows["_cells"])
        visits = pa.table(
            {"cell": cells, "row": start + np.repeat(np.arange(len(rows)), counts)}
        )
        visitors |= {
            (group, cell): own["row"].to_numpy()
            for (cell,), own in groups(visits, ["cell"])
        }
        start += len(rows)

    for tile in (near or tiles)():
        if (own := visitors.get((tile["_group"], tile["_cell"]))) is not None:
            standings.meet(tile, own)
    for tile in tiles() if exhaustive else ():
        if span := spans.get(tile["_group"]):
            standings.meet(
                tile, span, done=visitors.get((tile["_group"], tile["_cell"]))
            )

    carried = queries.drop_columns(["_group", "_cells", "vector"])
    for first in range(0, len(queries), _CANDIDATES_AT_ONCE):
        rows, places = np.nonzero(
            standings.scores[first : first + _CANDIDATES_AT_ONCE] > -np.inf
        )
        rows += first
        matches = {
            "item_id": standings.ids[rows, places],
            "score": standings.scores[rows, places],
        }
        kept = {name: carried[name].take(rows) for name in carried.column_names}
        yield pa.table({**kept, "rank": (places + 1).astype(np.int32), **matches})
