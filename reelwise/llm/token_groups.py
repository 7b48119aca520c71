"""Align two tokenizations of a task's texts into groups, split at the token boundaries they share."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.functions.arrays import (
    distinct,
    lengths_to_offsets,
    expand_ranges,
    to_list_array,
)
from reelwise.llm.encoders import Encoder, add_prefix_space
from reelwise.llm.text_batches import from_bytes, to_bytes

# A pair of ids is packed into one integer, with the second id in this many low bits.
ID_BITS = 21

# Target number of links per chunk. Links with the same first id are never split, but are bounded by the token count.
LINKS_AT_ONCE = 1 << 18

# Groups with more links are deduplicated by id first. A long run of one letter can be a single group.
MAX_PLAIN_LINKS = 64

GROUPS = "array<struct<start: long, end: long, a_ids: array<int>, b_ids: array<int>>>"

# Separator after a serialized id: within one side of a group, between sides, between groups, at the end of the text.
_SEPARATORS = (",", "|", ";", "")


class GroupedTokens(NamedTuple):
    """One tokenizer's flattened ``ids``, with the offsets of the ``texts`` and ``groups`` in that array."""

    ids: np.ndarray
    texts: np.ndarray
    groups: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the group index of each token."""
        return np.repeat(np.arange(len(self.groups) - 1), np.diff(self.groups))

    def weighted(
        self, is_large: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return group indices, token ids and counts, collapsing duplicate ids within large groups."""
        group_indices = self.owners()
        weights = np.ones(len(self.ids), int)
        if not is_large.any():
            return group_indices, self.ids, weights
        large_group_tokens = np.flatnonzero(is_large[group_indices])
        keys = (
            group_indices[large_group_tokens] << ID_BITS | self.ids[large_group_tokens]
        )
        _, first_indices, counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        weights[large_group_tokens] = 0
        weights[large_group_tokens[first_indices]] = counts
        nonzero_indices = np.flatnonzero(weights)
        return (
            group_indices[nonzero_indices],
            self.ids[nonzero_indices],
            weights[nonzero_indices],
        )


class TokenLinks(NamedTuple):
    """Packed id pairs that share a group, with the text index and the token pair count of each."""

    pairs: np.ndarray
    texts: np.ndarray
    weights: np.ndarray


class TokenGroups:
    """Aligned token groups of each non-empty, space-prefixed text. Texts that fail either round trip get no tokens."""

    def __init__(self, texts: pa.Array, first: Encoder, second: Encoder):
        prefixed = add_prefix_space(texts)
        encoders = (first, second)
        encodings = [
            encoder.encode(texts if encoder.adds_space else prefixed)
            for encoder in encoders
        ]
        round_trips = (
            pc.equal(encoder.spell(*encoding), prefixed)
            for encoder, encoding in zip(encoders, encodings)
        )
        is_lossless = pc.and_(*round_trips).to_numpy(zero_copy_only=False)
        if not is_lossless.all():
            ids_and_lengths = ((ids, np.diff(offsets)) for ids, offsets in encodings)
            encodings = [
                (ids[np.repeat(is_lossless, n)], lengths_to_offsets(n * is_lossless))
                for ids, n in ids_and_lengths
            ]

        byte_offsets = [
            lengths_to_offsets(encoder.lengths[ids])
            for encoder, (ids, _) in zip(encoders, encodings)
        ]
        boundary_counts = np.zeros(byte_offsets[0][-1] + 1, np.int8)
        for bounds in byte_offsets:
            boundary_counts[bounds] += 1
        self.a, self.b = (
            GroupedTokens(*tokens, np.flatnonzero(boundary_counts[bounds] == 2))
            for tokens, bounds in zip(encodings, byte_offsets)
        )
        self._bytes = byte_offsets[0][self.a.groups]
        self._texts = np.searchsorted(self.a.groups, self.a.texts)
        self._n_links = np.diff(self.a.groups) * np.diff(self.b.groups)

    def sizes(self) -> dict[str, np.ndarray]:
        """Return each text's token count per tokenizer, group count and link count."""
        return {
            "n_a": np.diff(self.a.texts),
            "n_b": np.diff(self.b.texts),
            "n_groups": np.diff(self._texts),
            "n_links": np.diff(lengths_to_offsets(self._n_links)[self._texts]),
        }

    def links(self) -> Iterator[TokenLinks]:
        """Yield all links in non-empty chunks of bounded size. No pair appears in more than one chunk."""
        is_large = self._n_links > MAX_PLAIN_LINKS
        a_groups, a_ids, a_weights = self.a.weighted(is_large)
        b_groups, b_ids, b_weights = self.b.weighted(is_large)
        b_sizes = np.bincount(b_groups)
        b_starts = lengths_to_offsets(b_sizes)
        links_per_token = b_sizes[a_groups]
        text_indices = np.repeat(np.arange(len(self._texts) - 1), np.diff(self._texts))
        links_per_id = np.bincount(a_ids, links_per_token).astype(int)
        chunk_by_id = (np.cumsum(links_per_id) // LINKS_AT_ONCE).astype(np.int32)
        chunk_by_token = chunk_by_id[a_ids]
        for chunk in distinct(chunk_by_id[links_per_id > 0]):
            chunk_tokens = np.flatnonzero(chunk_by_token == chunk)
            a, b = expand_ranges(
                b_starts[a_groups[chunk_tokens]], links_per_token[chunk_tokens]
            )
            pairs = (a_ids[chunk_tokens].astype(int) << ID_BITS)[a] | b_ids[b]
            yield TokenLinks(
                pairs,
                text_indices[a_groups[chunk_tokens]][a],
                a_weights[chunk_tokens][a] * b_weights[b],
            )

    def as_spans(self) -> pa.Array:
        """Return each text's groups in the ``GROUPS`` schema. Byte offsets include the prefix space."""
        n_groups = np.diff(self._texts)
        text_starts = np.repeat(self._bytes[self._texts[:-1]], n_groups)
        ids = (
            to_list_array(side.ids.astype(np.int32), np.diff(side.groups))
            for side in (self.a, self.b)
        )
        fields = [self._bytes[:-1] - text_starts, self._bytes[1:] - text_starts, *ids]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["start", "end", "a_ids", "b_ids"]),
            n_groups,
        )

    def in_writing(self, id_strings: pa.Array) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``, given :func:`build_id_strings` for all ids."""
        a_indices = self.a.ids * len(_SEPARATORS)
        b_indices = self.b.ids * len(_SEPARATORS)
        a_indices[self.a.groups[1:] - 1] += 1
        b_indices[self.b.groups[1:] - 1] += 2
        b_indices[distinct(self.b.texts)[1:] - 1] += 1

        sizes = np.column_stack([np.diff(self.a.groups), np.diff(self.b.groups)])
        is_side_a = np.repeat(np.tile([True, False], len(sizes)), sizes.ravel())
        indices = np.empty(len(is_side_a), a_indices.dtype)
        indices[is_side_a], indices[~is_side_a] = a_indices, b_indices
        data, offsets = to_bytes(id_strings.take(indices))
        return from_bytes(data, offsets[self.a.texts + self.b.texts]).cast(pa.string())


def build_id_strings(n_ids: int) -> pa.Array:
    """Build a lookup table of every id below ``n_ids`` as a decimal string, once per separator."""
    ids = pa.array(np.repeat(np.arange(n_ids), len(_SEPARATORS))).cast(pa.string())
    return pc.binary_join_element_wise(ids, pa.array(_SEPARATORS * n_ids), "").cast(
        pa.large_binary()
    )
