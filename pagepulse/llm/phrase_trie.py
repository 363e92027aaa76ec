"""A double-array trie of phrases that numpy follows from many places at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word's number in the vocabulary is spelled with DIGITS digits below RADIX, so that no state has many ways on.
DIGITS = 3
RADIX = 256
# States with as many ways on get places of their own; the others fill the holes between them.
LARGE = 8
SPACE = pa.scalar(b" ", pa.large_binary())


def _digit(codes: np.ndarray, place: int) -> np.ndarray:
    return codes // RADIX ** (DIGITS - 1 - place) % RADIX


def _heads(groups: pa.Array) -> pa.Array:
    """The groups as words: with a space before them, as no word has."""
    return pc.binary_join_element_wise(pa.scalar(b"", pa.large_binary()), groups, SPACE)


class PhraseTrie:
    """Phrases of words under a root for each group, such as the language that they come from.

    A state is a place in two arrays: the state that follows ``s`` with digit
    ``d`` stands at ``base[s] + d``, if ``check`` holds ``s`` there.
    """

    def __init__(self, groups: pa.Array, phrases: pa.Array):
        """``groups`` and ``phrases`` (words joined by a space) are binary arrays of equal length."""
        # Each word is looked up once, and 32-bit numbers stand for the rest, so that building takes little memory.
        groups, words = groups.dictionary_encode(), pc.split_pattern(phrases, b" ")
        lengths, flat = pc.list_value_length(words).to_numpy(), words.flatten().dictionary_encode()
        heads = _heads(groups.dictionary.cast(pa.large_binary()))
        symbols = pa.concat_arrays([heads, flat.dictionary.cast(pa.large_binary())])
        groups, flat = groups.indices.to_numpy(), flat.indices.to_numpy()
        del words
        seen = np.concatenate([np.bincount(groups, minlength=len(heads)), np.bincount(flat, minlength=len(symbols) - len(heads))])
        # Common words first: their digits are then alike, and the ways on from a state lie close together.
        order = np.argsort(-seen, kind="stable")
        self.words = symbols.take(pa.array(order))
        codes = np.empty(len(order), np.int32)
        codes[order] = np.arange(len(order))
        self._build(codes[groups], codes[len(heads) :][flat], lengths)

    def codes(self, words: pa.Array) -> np.ndarray:
        """The vocabulary's number of each word; -1 where it holds none."""
        found = pc.index_in(words, value_set=self.words)
        return pc.fill_null(found, -1).to_numpy(zero_copy_only=False).astype(np.int64)

    def _build(self, heads: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> None:
        first = np.cumsum(lengths, dtype=np.int32) - lengths
        node, made = np.zeros(len(heads), np.int32), 1
        parents, digits = [], []
        for depth in range(int(lengths.max(initial=0)) + 1):
            there = np.flatnonzero(lengths >= depth).astype(np.int32)
            codes = words[first[there] + depth - 1] if depth else heads
            for digit in range(DIGITS):
                ways, place = np.unique(node[there].astype(np.int64) * RADIX + _digit(codes, digit), return_inverse=True)
                parents.append((ways // RADIX).astype(np.int32))
                digits.append((ways % RADIX).astype(np.int32))
                node[there] = made + place
                made += len(ways)
        del node, there, codes, ways, place
        self._place(np.concatenate(parents), np.concatenate(digits), made)

    def _place(self, parents: np.ndarray, digits: np.ndarray, made: int) -> None:
        """Choose ``base`` for every node with ways on (``parents`` rises), so that no two ways meet."""
        begins = np.flatnonzero(np.diff(parents, prepend=np.int32(-1))).astype(np.int32)
        sizes = np.diff(begins, append=np.int32(len(parents)))
        low, high = digits[begins], digits[begins + sizes - 1]
        base = np.zeros(len(begins), np.int32)
        large = sizes >= LARGE
        ends = np.cumsum((high - low + 1)[large])
        # Place 0 is the root; the first RADIX places stay free, so that no base is negative.
        base[large] = RADIX + ends - (high - low + 1)[large] - low[large]
        used = RADIX + int(ends[-1] if len(ends) else 0)
        few = (sizes > 1) & ~large
        room = used + 3 * int(sizes[few].sum()) + made + 2 * RADIX
        taken = np.zeros(room, bool)
        taken[:RADIX] = True
        of_way = np.repeat(np.arange(len(begins), dtype=np.int32), sizes)
        taken[base[of_way[large[of_way]]] + digits[large[of_way]]] = True
        claims, rng = np.zeros(room, np.int32), np.random.default_rng(0)
        last = used + 3 * int(sizes[few].sum())
        open_ways = np.flatnonzero(few[of_way]).astype(np.int32)
        while len(open_ways):
            group = of_way[open_ways]
            edges = np.flatnonzero(np.diff(group, prepend=np.int32(-1)))
            tried = np.repeat(rng.integers(RADIX, last + RADIX, len(edges), np.int32), np.diff(edges, append=len(group)))
            places = tried + digits[open_ways]
            claims[places] = group
            free = np.logical_and.reduceat(~taken[places] & (claims[places] == group), edges)
            won = np.repeat(free, np.diff(edges, append=len(group)))
            taken[places[won]] = True
            base[group[won]] = tried[won]
            open_ways = open_ways[~won]
        del claims
        single = np.flatnonzero(sizes == 1)
        base[single] = np.flatnonzero(~taken)[: len(single)] - digits[begins[single]]
        places = base[of_way] + digits
        # Nodes are numbered in the order of the ways that lead to them.
        place_of = np.concatenate([np.zeros(1, np.int32), places])
        size = int(place_of.max()) + RADIX + 1
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.base[place_of[parents[begins]]] = base
        self.check[places] = place_of[parents]

    def group_states(self, groups: list[bytes]) -> np.ndarray:
        """The state below which each group's phrases begin; -1 where it has none."""
        return self.follow(np.zeros(len(groups), np.int64), self.codes(_heads(pa.array(groups, pa.large_binary()))))

    def follow(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The state that each state's next word leads to; -1 where there is none."""
        going = np.flatnonzero((states >= 0) & (codes >= 0))
        now, codes = states[going], codes[going]
        for digit in range(DIGITS):
            after = self.base[now] + _digit(codes, digit)
            known = self.check[after] == now
            going, now, codes = going[known], after[known], codes[known]
        reached = np.full(len(states), -1, np.int64)
        reached[going] = now
        return reached

    def phrases(self, states: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """The group and the phrase that lead to each state; the phrase is empty for a group's own state."""
        now, group, found = states.astype(np.int64), np.zeros(len(states), np.int64), []
        while not found or now.any():
            codes, there = np.zeros(len(now), np.int64), now > 0
            for digit in reversed(range(DIGITS)):
                before = np.where(there, self.check[now], 0)
                codes += np.where(there, now - self.base[before], 0) * RADIX ** (DIGITS - 1 - digit)
                now = before
            group = np.where(there & (now == 0), codes, group)
            found.append(self.words.take(pa.array(codes, mask=now == 0)))
        # Only a group's own state has no last word.
        found[0] = found[0].fill_null(b"")
        joined = pc.binary_join_element_wise(*reversed(found), SPACE, null_handling="skip")
        groups = pc.binary_replace_slice(self.words.take(pa.array(group)).cast(pa.binary()), 0, 1, b"")
        return groups, joined.cast(pa.binary())
