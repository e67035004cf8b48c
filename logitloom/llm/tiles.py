"""Verification step of the grouped prefix join, run on the few thousand sets in one tile.

A tile has the columns ``node, group, component, size, shared`` and ``block``, which equals ``low`` or ``high``.
Unless those two are the same block, only sets from different blocks are compared.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from logitloom.llm.batches import indices_within_runs, lengths_to_offsets


def spanning_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link each component to the smallest component id it connects to in the tile, skipping already connected pairs."""
    initial_components = tile["component"].to_numpy()
    components = initial_components.copy()
    for row, matches, _ in _iter_similar_members(tile, threshold, components):
        merged = np.append(components[matches], components[row])
        components[np.isin(components, merged)] = merged.min()
    changed_ids, first_indices = np.unique(
        initial_components[components != initial_components], return_index=True
    )
    return pa.table(
        {
            "a": changed_ids,
            "b": components[components != initial_components][first_indices],
        }
    )


def all_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return every pair of nodes in the tile with a Jaccard similarity of at least ``threshold``."""
    nodes = tile["node"].to_numpy()
    edges = [(nodes[:0], nodes[:0], np.empty(0))]
    for row, matches, similarities in _iter_similar_members(tile, threshold, nodes):
        edges.append((np.full(len(matches), nodes[row]), nodes[matches], similarities))
    return pa.table(
        [np.concatenate(parts) for parts in zip(*edges, strict=True)],
        ["a", "b", "similarity"],
    )


def link_totals(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Sum ``copies`` over the neighbours of each linked node. The tile must also have a ``copies`` column."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    totals = np.zeros(len(tile), np.int64)
    for row, matches, _ in _iter_similar_members(tile, threshold, nodes):
        totals[row] += copies[matches].sum()
        totals[matches] += copies[row]
    return pa.table({"node": nodes[totals > 0], "links": totals[totals > 0]})


def _iter_similar_members(
    tile: pa.Table, threshold: Fraction, components: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(row, matching rows, similarities)`` for each row that has a match.

    The caller may merge ``components`` in place during iteration.
    """
    shared = tile["shared"].combine_chunks()
    sizes = tile["size"].to_numpy()
    blocks = tile["block"].to_numpy()
    lengths = shared.value_lengths().to_numpy()
    vocabulary, tokens = np.unique(shared.flatten().to_numpy(), return_inverse=True)
    offsets = lengths_to_offsets(lengths)
    is_single_block = tile["low"][0] == tile["high"][0]
    _, first_rows, groups = np.unique(
        tile["group"].to_numpy(), return_index=True, return_inverse=True
    )
    is_pending = np.ones(len(tile), bool)
    for group, is_candidate in _iter_candidate_group_pairs(
        tokens, offsets[first_rows], lengths[first_rows], sizes[first_rows], threshold
    ):
        for row in np.flatnonzero(groups == group):
            is_pending[row] = False
            needs_comparison = (components != components[row]) & (
                is_single_block | (blocks != blocks[row])
            )
            candidates = np.flatnonzero(
                is_candidate[groups] & is_pending & needs_comparison
            )
            if not len(candidates):
                continue
            has_token = np.zeros(len(vocabulary), bool)
            has_token[tokens[offsets[row] : offsets[row + 1]]] = True
            candidate_tokens = tokens[
                np.repeat(offsets[candidates], lengths[candidates])
                + indices_within_runs(lengths[candidates])
            ]
            overlaps = np.add.reduceat(
                has_token[candidate_tokens],
                lengths_to_offsets(lengths[candidates])[:-1],
                dtype=np.int64,
            )
            union_sizes = sizes[row] + sizes[candidates] - overlaps
            is_similar = (
                overlaps * threshold.denominator >= union_sizes * threshold.numerator
            )
            if is_similar.any():
                yield row, candidates[is_similar], overlaps[is_similar] / union_sizes[
                    is_similar
                ]
        if components.min() == components.max():
            return


def _iter_candidate_group_pairs(
    tokens: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each group with a mask of the candidate groups that pass the prefix and positional filters.

    Groups with the fewest unshared tokens come first, since they produce the most links.
    """
    numerator, denominator = threshold.as_integer_ratio()
    prefix_lengths = lengths - (sizes * numerator + denominator - 1) // denominator + 1
    posting_groups = np.repeat(np.arange(len(sizes)), prefix_lengths)
    positions = indices_within_runs(prefix_lengths)
    offsets = lengths_to_offsets(prefix_lengths)
    posting_tokens = tokens[starts[posting_groups] + positions]
    posting_sizes = sizes[posting_groups]
    max_match_sizes = (lengths[posting_groups] - positions) * (
        numerator + denominator
    ) // numerator - posting_sizes
    max_size_by_token = np.zeros(posting_tokens.max() + 1, np.int64)
    for group in np.argsort(sizes - lengths):
        group_slice = slice(offsets[group], offsets[group + 1])
        max_size_by_token[posting_tokens[group_slice]] = max_match_sizes[group_slice]
        is_candidate = np.zeros(len(sizes), bool)
        is_candidate[
            posting_groups[
                (posting_sizes <= max_size_by_token[posting_tokens])
                & (sizes[group] <= max_match_sizes)
            ]
        ] = True
        max_size_by_token[posting_tokens[group_slice]] = 0
        yield group, is_candidate
