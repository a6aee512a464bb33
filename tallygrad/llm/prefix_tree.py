"""A trie of ordered sets, searched for the sets that resemble any of many probes. For use inside tasks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from tallygrad.llm.words import group_indices


@dataclass
class _Node:
    """A run of tokens that all sets below share, with the bounds that let a search skip those sets."""

    tokens: np.ndarray
    smallest_size: int
    longest_rest: int
    ending: list[int]
    children: list["_Node"] = field(default_factory=list)


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    differences = np.flatnonzero(first[:length] != second[:length])
    return differences[0] if len(differences) else length


def _build_trie(paths: Sequence[np.ndarray], sizes: np.ndarray) -> _Node:
    """In lexical order, the paths below a node are neighbours, and part where their common length is smallest."""
    order = np.array(
        sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
    )
    lengths = np.array([len(paths[i]) for i in order])
    common = np.array(
        [_common_prefix_length(paths[i], paths[j]) for i, j in pairwise(order)],
        np.int64,
    )
    top: list[_Node] = []
    pending = [(top, 0, len(order), 0)]
    while pending:
        siblings, low, high, start = pending.pop()
        depth = common[low : high - 1].min(initial=lengths[low])
        node = _Node(
            paths[order[low]][start:depth],
            sizes[order[low:high]].min(),
            lengths[low:high].max() - depth,
            [],
        )
        siblings.append(node)
        for first, last in pairwise(
            [low, *(low + 1 + np.flatnonzero(common[low : high - 1] == depth)), high]
        ):
            if lengths[first] == depth:
                node.ending.append(order[first])
            else:
                pending.append((node.children, first, last, depth))
    return top[0]


class _MembershipBitmap:
    """Which set holds which token, as a matrix of bits."""

    def __init__(self, owner: np.ndarray, tokens: np.ndarray, n_sets: int):
        self._bits = np.zeros((tokens.max(initial=0) // 64 + 1, n_sets), np.uint64)
        np.add.at(self._bits, (tokens >> 6, owner), self._flags(tokens))
        self._entries = owner << 32 | tokens
        self.ends = np.cumsum(np.bincount(owner, minlength=n_sets))

    @staticmethod
    def _flags(tokens: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (tokens & 63).view(np.uint64)

    def count_among(self, sets: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """How many of the ascending `tokens` each of the sets holds."""
        starts = np.flatnonzero(np.diff(tokens >> 6, prepend=-1))
        held = (
            self._bits[tokens[starts, None] >> 6, sets]
            & np.add.reduceat(self._flags(tokens), starts)[:, None]
        )
        return np.bitwise_count(held).sum(axis=0, dtype=np.int64)

    def count_after(self, sets: np.ndarray, token: int) -> np.ndarray:
        """How many tokens beyond `token` each of the sets holds."""
        return self.ends[sets] - np.searchsorted(
            self._entries, sets << 32 | token, side="right"
        )


def find_similar_sets(
    sets: Sequence[np.ndarray], n_stored: int, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Store the first `n_stored` sets in a trie and probe it with the others or, if there are none, with themselves.

    Sets are ascending arrays. Yields a stored set's index with those of the later probes whose
    Jaccard similarity to it is at least `percent`. All probes walk down together, so the overlap
    with a shared prefix is counted once for the sets below it. A probe leaves a subtree when the
    tokens that remain on either side are too few.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    _, ranks, n_holders = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # A token that only one set holds counts in its size, but can be in no overlap and needs no place in the trie.
    shared = n_holders[ranks] > 1
    tokens = (np.cumsum(n_holders > 1) - 1)[ranks[shared]]
    membership = _MembershipBitmap(group_indices(sizes)[shared], tokens, len(sets))

    def suffices(overlap: np.ndarray, probes: np.ndarray, size: int) -> np.ndarray:
        return 100 * overlap >= percent * (sizes[probes] + size - overlap)

    probes = np.arange(n_stored % len(sets), len(sets))
    pending = [
        (
            _build_trie(np.split(tokens, membership.ends)[:n_stored], sizes),
            probes,
            np.zeros_like(probes),
        )
    ]
    while pending:
        node, probes, overlap = pending.pop()
        if len(node.tokens):
            overlap = overlap + membership.count_among(probes, node.tokens)
            best = overlap + np.minimum(
                membership.count_after(probes, node.tokens[-1]), node.longest_rest
            )
            alive = suffices(best, probes, node.smallest_size)
            probes, overlap = probes[alive], overlap[alive]
        for stored in node.ending:
            if len(
                partners := probes[
                    suffices(overlap, probes, sizes[stored]) & (probes > stored)
                ]
            ):
                yield stored, partners
        if len(probes):
            pending += [(child, probes, overlap) for child in node.children]
