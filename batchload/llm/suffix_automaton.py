"""A word-level suffix automaton that matches word sequences occurring more than once."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from batchload.llm.tasks import compute_run_indices
from batchload.llm.words import Words

_LANE_WORDS = 64


@dataclass(frozen=True)
class RepeatAutomaton:
    """Suffix automaton states that occur at least twice, stored as flat arrays for broadcasting.

    The transition from state ``s`` on word ``w`` has the key ``s * len(vocabulary) + w``.
    """

    vocabulary: pa.Array
    keys: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    depths: np.ndarray

    @classmethod
    def build(cls, passages: Words, frequencies: np.ndarray) -> RepeatAutomaton:
        """Build the automaton from ``passages`` and their occurrence counts in ``frequencies``."""
        encoded = passages.flat.dictionary_encode()
        transitions, links, depths, counts = _build_suffix_automaton(
            encoded.indices.to_numpy().tolist(),
            passages.offsets.tolist(),
            frequencies.tolist(),
        )
        # A suffix link's target has every end position of its source, plus at least one more.
        is_repeated = np.array(counts) > 1
        is_repeated[links[1:]] = True
        states = np.flatnonzero(is_repeated)
        transitions = [transitions[state] for state in states.tolist()]

        out_degrees = np.fromiter(map(len, transitions), np.int64)
        symbols = np.fromiter(chain.from_iterable(transitions), np.int64)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        keys = np.repeat(states, out_degrees) * len(encoded.dictionary) + symbols
        valid_indices = np.flatnonzero(is_repeated[targets] & (symbols >= 0))
        order = valid_indices[np.argsort(keys[valid_indices])]
        return cls(
            encoded.dictionary,
            # Append a sentinel key that never matches so binary search results stay in bounds.
            np.append(keys[order], np.iinfo(np.int64).max),
            targets[order],
            np.array(links, np.int32),
            np.array(depths, np.int32),
        )

    def matching_statistics(self, texts: Words, max_length: int) -> np.ndarray:
        """Return the length of the longest repeat ending at each word, capped at ``max_length``.

        Texts are split into lanes that overlap by ``max_length - 1`` words and run in lockstep.
        Each lane either takes a transition or follows its suffix link and retries the same word.
        """
        symbols = pc.index_in(texts.flat, self.vocabulary).fill_null(-1).to_numpy()
        match_lengths = np.zeros(len(symbols), np.int32)
        text_idx, lane_idx = compute_run_indices(-(-texts.counts // _LANE_WORDS))
        start = texts.offsets[text_idx] + lane_idx * _LANE_WORDS
        position = np.maximum(start - max_length + 1, texts.offsets[text_idx])
        end = np.minimum(start + _LANE_WORDS, texts.offsets[text_idx + 1])
        state = np.zeros_like(position)
        length = np.zeros_like(position)
        while (active := position < end).any():
            start = start[active]
            position = position[active]
            end = end[active]
            state, length = state[active], length[active]
            key = state * len(self.vocabulary) + symbols[position]
            key_idx = np.searchsorted(self.keys, key)
            has_transition = (self.keys[key_idx] == key) & (symbols[position] >= 0)
            needs_fallback = ~has_transition & (state != 0)
            state[has_transition] = self.targets[key_idx[has_transition]]
            length[has_transition] += 1
            state[needs_fallback] = self.links[state[needs_fallback]]
            length[needs_fallback] = self.depths[state[needs_fallback]]
            past_overlap = position >= start
            match_lengths[position[past_overlap]] = length[past_overlap]
            position[~needs_fallback] += 1
        return np.minimum(match_lengths, max_length)


def _build_suffix_automaton(
    symbols: list[int], offsets: list[int], frequencies: list[int]
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Build transitions, suffix links, depths and unpropagated counts online (Blumer et al., 1985).

    Each passage is terminated by a unique negative symbol, so no repeat spans two passages.
    """
    transitions = [{}]
    links = [-1]
    depths = [0]
    counts = [0]
    last = 0
    for passage_idx, (start, end) in enumerate(pairwise(offsets)):
        weight = frequencies[passage_idx]
        for symbol in (*symbols[start:end], ~passage_idx):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            depths.append(depths[state] + 1)
            counts.append(weight)
            while (
                state >= 0
                and (target := transitions[state].setdefault(symbol, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if depths[target] == depths[state] + 1:
                links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            depths.append(depths[state] + 1)
            counts.append(0)
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = links[state]
    return transitions, links, depths, counts
