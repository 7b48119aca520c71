"""Encoding and similarity aggregates for user rating histories within a Spark task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.functions.arrays import (
    SCORES_AT_ONCE,
    iter_batches,
    flat,
    from_bytes,
    delta_decode,
    list_lengths,
    lengths_to_offsets,
    expand_ranges,
    to_binary_array,
    delta_encode,
)

# Use binary search instead of a full scan when a history is this many times longer than the list of target movies.
_SEARCH_RATIO = 8

# Cost model for choosing the sparse or dense path. One sparse rating pair costs _CELLS_PER_PAIRING cells of a dense
# matrix product, and densifying a user's ratings costs as much as _FILLING extra users on the other side.
_CELLS_PER_PAIRING = 150
_FILLING = 25

# Terms to sum over two users' co-rated movies, given as the exponents of their ratings x and y.
_COSINE_TERMS = ((1, 1), (2, 0), (0, 2))
_SUPPORT_TERM = (0, 0)

# A compact entry holds the low 16 bits of the movie id delta (``step``) and the rating times 16 (``mark``). The top bit
# of ``mark`` flags a delta that overflows into ``leaps``; its other bits are 0 if the rating is in ``odd_ratings``.
COMPACT = "entries binary, leaps binary, odd_ratings binary"
_ENTRY = np.dtype([("step", "<u2"), ("mark", "u1")])
_LEAP = 128


class _IndexedRatings(NamedTuple):
    """Sparse ratings for one side of a comparison, with user and movie indices local to that comparison."""

    n_users: int
    owners: np.ndarray
    movies: np.ndarray
    values: np.ndarray

    def dense_powers(self, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, ...]:
        """Return movie-by-user matrices of the positive ratings to powers 0, 1 and 2, skipping movies with row -1."""
        values = np.zeros((n_rows + 1, self.n_users))
        values[rows[self.movies], self.owners] = self.values
        return np.sign(values[:-1]), values[:-1], values[:-1] ** 2


def cosine_from_sums(xy: np.ndarray, xx: np.ndarray, yy: np.ndarray) -> np.ndarray:
    """Compute cosine similarities from dot products and squared norms, overwriting ``xy`` and ``xx``."""
    xx *= yy
    return np.divide(
        xy, np.sqrt(np.maximum(xx, np.finfo(float).tiny, out=xx), out=xx), out=xy
    )


def compact(received: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Losslessly encode non-empty histories as ``COMPACT`` columns, at about a fifth of their original size."""
    for batch in received:
        lengths = list_lengths(batch["movie_ids"])
        ratings = flat(batch["ratings"]).astype(float)
        starts = lengths_to_offsets(lengths)[:-1]
        deltas = delta_encode(flat(batch["movie_ids"]).astype(int), starts)
        scaled_ratings = ratings * 16
        is_overflow = deltas >> 16 != 0
        is_unpackable = np.clip(np.rint(scaled_ratings), 1, _LEAP - 1) != scaled_ratings
        entries = np.empty(len(deltas), _ENTRY)
        entries["step"], entries["mark"] = (
            deltas & 0xFFFF,
            np.where(is_unpackable, 0, scaled_ratings) + _LEAP * is_overflow,
        )
        yield (
            batch.drop_columns(["movie_ids", "ratings"])
            .append_column(
                "entries",
                to_binary_array(entries.view(np.uint8), lengths * _ENTRY.itemsize),
            )
            .append_column(
                "leaps",
                to_binary_array(
                    deltas[is_overflow] >> 16,
                    np.add.reduceat(is_overflow, starts, dtype=int),
                ),
            )
            .append_column(
                "odd_ratings",
                to_binary_array(
                    ratings[is_unpackable],
                    np.add.reduceat(is_unpackable, starts, dtype=int),
                ),
            )
        )


def _factorize(rated: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct movie ids and each input value's 32-bit index into them."""
    movie_ids = np.sort(pc.unique(rated).to_numpy())
    return movie_ids, pc.index_in(rated, pa.array(movie_ids)).to_numpy()


def history_lengths(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the number of entries in each history, in either list or compact format."""
    if "entries" not in rows.column_names:
        return list_lengths(rows["movie_ids"])
    return pc.binary_length(rows["entries"]).to_numpy().astype(int) // _ENTRY.itemsize


def decode_movie_ids(
    rows: pa.Table | pa.RecordBatch, lengths: np.ndarray
) -> np.ndarray:
    """Decode the movie id of each entry in compact histories with the given lengths."""
    entries = from_bytes(rows["entries"], _ENTRY)
    deltas = entries["step"].astype(int)
    deltas[np.flatnonzero(entries["mark"] >= _LEAP)] += (
        from_bytes(rows["leaps"], np.int64) << 16
    )
    return delta_decode(deltas, lengths_to_offsets(lengths)[:-1])


def decode_ratings(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decode the rating of each entry in compact histories."""
    scaled_ratings = from_bytes(rows["entries"], _ENTRY)["mark"] & _LEAP - 1
    ratings = scaled_ratings / 16
    ratings[scaled_ratings == 0] = from_bytes(rows["odd_ratings"])
    return ratings


def _unpack_histories(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the history lengths, the distinct movie ids, and each entry's movie index and rating."""
    lengths = history_lengths(table)
    if "entries" not in table.column_names:
        return (
            lengths,
            *_factorize(pc.list_flatten(table["movie_ids"])),
            flat(table["ratings"]),
        )
    return (
        lengths,
        *_factorize(pa.array(decode_movie_ids(table, lengths))),
        decode_ratings(table),
    )


class RatingHistories:
    """An index over ``(user_id, movie_ids, ratings)`` rows, with lists sorted by movie, or their :func:`compact` form."""

    def __init__(self, table: pa.Table):
        # Sort only the user index to avoid copying all the entries.
        user_ids = table["user_id"].to_numpy()
        lengths, self.movie_ids, self.movies, self.ratings = _unpack_histories(table)
        order = np.argsort(user_ids, kind="stable")
        self.user_ids = user_ids[order]
        self.lengths = lengths[order]
        self.starts = lengths_to_offsets(lengths)[order]
        self._collector, self._place = np.zeros((2, len(self.movie_ids)), int)

    @classmethod
    def of_both(cls, left: pa.Table, right: pa.Table) -> RatingHistories:
        """Build an index from the union of both sides of a tile, deduplicated by user."""
        column_names = ["user_id", "movie_ids", "ratings"]
        combined = pa.concat_tables(
            [left.select(column_names), right.select(column_names)],
            promote_options="permissive",
        )
        return cls(
            combined.take(
                np.unique(combined["user_id"].to_numpy(), return_index=True)[1]
            )
        )

    @property
    def rated(self) -> np.ndarray:
        """The movie id of each entry."""
        return self.movie_ids[self.movies]

    def seated(self, assignments: pa.Table, *sort_cols: str) -> pa.Table:
        """Filter ``assignments`` to users who have a history and sort by ``sort_cols``."""
        matched = assignments.filter(
            pc.is_in(assignments["user_id"], pa.array(self.user_ids))
        )
        return matched.sort_by([(name, "ascending") for name in sort_cols])

    def find(self, user_ids: np.ndarray) -> np.ndarray:
        """Map user ids to the user indices that the other methods expect."""
        return np.searchsorted(self.user_ids, user_ids)

    def entries(
        self, users: np.ndarray, target_movies: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the users' entries as two index arrays: one into ``users``, one into ``movies`` and ``ratings``.

        If ``target_movies`` is given, entries for other movies may be omitted.
        """
        lengths = self.lengths[users]
        long_histories = (
            []
            if target_movies is None
            else np.flatnonzero(lengths > _SEARCH_RATIO * (len(target_movies) + 32))
        )
        lengths[long_histories] = 0
        user_idx, entry_idx = expand_ranges(self.starts[users], lengths)
        # Match dtypes up front; otherwise each search would upcast the whole history.
        target_movies = (
            target_movies.astype(self.movies.dtype, copy=False)
            if len(long_histories)
            else None
        )
        for i in long_histories:
            start = self.starts[users[i]]
            length = self.lengths[users[i]]
            candidates = start + np.unique(
                np.searchsorted(self.movies[start : start + length - 1], target_movies)
            )
            user_idx = np.append(user_idx, np.full(len(candidates), i))
            entry_idx = np.append(entry_idx, candidates)
        return user_idx, entry_idx

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise cosine similarity of two sets of users over co-rated movies, or 0 if there are none."""
        return cosine_from_sums(*self._sums(left, right, _COSINE_TERMS))

    def supported_cosines(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return :meth:`cosines` along with each pair's support (the number of co-rated movies)."""
        *sums, support = self._sums(left, right, (*_COSINE_TERMS, _SUPPORT_TERM))
        return cosine_from_sums(*sums), support.astype(int)

    def _sums(
        self, left: np.ndarray, right: np.ndarray, terms: Sequence[tuple[int, int]]
    ) -> list[np.ndarray]:
        """Return a matrix of sums per term, using dense products for popular movies and a sparse join for the rest."""
        if self.lengths[left].sum() > self.lengths[right].sum():
            return [
                total.T
                for total in self._sums(right, left, [term[::-1] for term in terms])
            ]
        left_user_idx, left_entries = self.entries(left)
        movie_order = np.argsort(self.movies[left_entries])
        left_user_idx = left_user_idx[movie_order]
        left_entries = left_entries[movie_order]
        movies, starts, counts = np.unique(
            self.movies[left_entries], return_index=True, return_counts=True
        )
        right_user_idx, right_entries = self.entries(right, movies)

        self._place[movies] = np.arange(1, len(movies) + 1)
        positions = self._place[self.movies[right_entries]]
        self._place[movies] = 0
        matched = np.flatnonzero(positions)
        x = _IndexedRatings(
            len(left),
            left_user_idx,
            np.repeat(np.arange(len(movies)), counts),
            self.ratings[left_entries],
        )
        y = _IndexedRatings(
            len(right),
            right_user_idx[matched],
            positions[matched] - 1,
            self.ratings[right_entries[matched]],
        )

        n_pairs = counts * np.bincount(y.movies, minlength=len(movies))
        is_dense = n_pairs * _CELLS_PER_PAIRING >= (len(left) + _FILLING) * (
            len(right) + _FILLING
        )
        y_idx, x_idx = expand_ranges(starts[y.movies], (counts * ~is_dense)[y.movies])
        flat_idx = (x.owners * len(right))[x_idx] + y.owners[y_idx]
        x_powers = (1, x.values[x_idx], x.values[x_idx] ** 2)
        y_powers = (1, y.values[y_idx], y.values[y_idx] ** 2)
        sums = [np.zeros((len(left), len(right))) for _ in terms]
        for total, (x_exp, y_exp) in zip(sums, terms):
            np.add.at(total.ravel(), flat_idx, 1.0 * x_powers[x_exp] * y_powers[y_exp])

        for dense_movies in iter_batches(
            np.flatnonzero(is_dense), SCORES_AT_ONCE // max(len(left), len(right))
        ):
            rows = np.full(len(movies), -1)
            rows[dense_movies] = np.arange(len(dense_movies))
            x_powers = x.dense_powers(rows, len(dense_movies))
            y_powers = y.dense_powers(rows, len(dense_movies))
            for total, (x_exp, y_exp) in zip(sums, terms):
                total += x_powers[x_exp].T @ y_powers[y_exp]
        return sums

    def co_ratings(
        self, raters: np.ndarray, ratings: np.ndarray, target_movies: np.ndarray | None
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the movies co-rated with one movie, with sums over its ratings ``x`` and their ratings ``y``.

        If ``target_movies`` is given, sums are only guaranteed to be complete for those movies.
        """
        user_idx, entry_idx = self.entries(raters, target_movies)
        movies = self.movies[entry_idx]
        x = ratings[user_idx]
        y = self.ratings[entry_idx]
        # Use the index of one entry per movie as its group id, which groups by movie without sorting.
        self._collector[movies] = np.arange(len(movies))
        group_ids = self._collector[movies]
        support = np.bincount(group_ids)
        nonempty_groups = np.flatnonzero(support)
        terms = {"xy": x * y, "xx": x * x, "yy": y * y, "y": y}
        sums = {
            name: np.bincount(group_ids, term)[nonempty_groups]
            for name, term in terms.items()
        }
        return movies[nonempty_groups], {"support": support[nonempty_groups], **sums}
