"""Compile regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns may use literals, character classes, ``.``, groups, alternation, greedy quantifiers and a
leading ``(?i)`` for ASCII case-insensitive matching. They are parsed with Python's regex parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can safely delimit texts.
SEPARATOR = 0xFF
_TEXT_BYTES = frozenset(range(SEPARATOR))
_LANE_BYTES = 250


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA where ``moves[state, classes[byte]]`` is the next state.

    Bit ``n`` of ``accepts[state]`` is set if pattern ``n`` has just matched. ``dead`` is the state
    from which no match is possible, or -1 if there is none.
    """

    classes: bytes
    moves: np.ndarray
    accepts: np.ndarray
    start: int
    dead: int

    def accepts_after(self, data: bytes) -> np.ndarray:
        """Return the accept bitmask after each byte.

        The input is split into vectorised lanes, each run speculatively from the start state. The
        start of each lane is then recomputed from the actual preceding state until both runs agree.
        """
        n_lanes = len(data) // _LANE_BYTES + 1
        padded = data.ljust(n_lanes * _LANE_BYTES, bytes([SEPARATOR]))
        symbols = np.frombuffer(padded.translate(self.classes), np.uint8)
        transitions = self.moves.ravel()
        n_classes = self.moves.shape[1]
        states = np.empty((_LANE_BYTES, n_lanes), transitions.dtype)
        current = np.full(n_lanes, self.start, transitions.dtype)
        for step, column in enumerate(symbols.reshape(n_lanes, _LANE_BYTES).T):
            current = states[step] = transitions.take(current * n_classes + column)
        states = states.T.ravel()

        pending = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        while pending.size:
            recomputed = self.moves[states[pending - 1], symbols[pending]]
            changed = recomputed != states[pending]
            states[pending] = recomputed
            pending = pending[changed & (pending + 1 < len(data))] + 1
        return self.accepts.take(states[: len(data)])

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end offset of the longest match at ``start``, or ``start`` if none exists."""
        state, end = self.start, start
        for offset in range(start, len(data)):
            state = self.moves.item(state, self.classes[data[offset]])
            if state == self.dead:
                break
            if self.accepts.item(state):
                end = offset + 1
        return end


def compile_matcher(pattern: str) -> Automaton:
    """Compile an anchored DFA that scans forwards and accepts at the end of a match."""
    nfa = _NFA([pattern], backwards=False)
    return _minimise(*_determinise(nfa, restart=frozenset()))


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile an unanchored DFA that scans backwards and accepts at the start of any match."""
    if len(patterns) > 64:
        raise ValueError("one automaton takes at most 64 patterns")
    nfa = _NFA(patterns, backwards=True)
    return _minimise(*_determinise(nfa, restart=nfa.closure(nfa.entries)))


class _NFA:
    """A nondeterministic finite automaton. ``reads[node]`` is None for epsilon transitions."""

    def __init__(self, patterns: Sequence[str], backwards: bool) -> None:
        self.reads: list[frozenset[int] | None] = []
        self.targets: list[list[int]] = []
        self.backwards = backwards
        self.exits = [self._node(frozenset()) for _ in patterns]
        self.entries = []
        for pattern, exit_node in zip(patterns, self.exits):
            tree = syntax.parse(pattern.encode())
            self.entries.append(
                self._chain(tree, exit_node, bool(tree.state.flags & re.I))
            )

    def closure(self, nodes: Iterable[int]) -> frozenset[int]:
        """Return the byte-consuming and accepting nodes in the epsilon closure of ``nodes``."""
        visited, stack = set(), list(nodes)
        while stack:
            node = stack.pop()
            if node not in visited and self.reads[node] is None:
                stack += self.targets[node]
            visited.add(node)
        return frozenset(node for node in visited if self.reads[node] is not None)

    def _node(self, byte_set: frozenset[int] | None, *targets: int) -> int:
        self.reads.append(byte_set)
        self.targets.append(list(targets))
        return len(self.reads) - 1

    def _chain(self, items, next_node: int, ignore_case: bool) -> int:
        """Add nodes that match ``items`` and continue to ``next_node``; return the entry node."""
        for opcode, value in items if self.backwards else reversed(list(items)):
            if opcode is syntax.BRANCH:
                next_node = self._node(
                    None,
                    *(
                        self._chain(branch, next_node, ignore_case)
                        for branch in value[1]
                    ),
                )
            elif opcode is syntax.SUBPATTERN and not any(value[1:3]):
                next_node = self._chain(value[3], next_node, ignore_case)
            elif opcode is syntax.MAX_REPEAT:
                next_node = self._repeat(*value, next_node, ignore_case)
            else:
                next_node = self._node(
                    _matching_bytes(opcode, value, ignore_case), next_node
                )
        return next_node

    def _repeat(
        self, min_count: int, max_count: int, body, next_node: int, ignore_case: bool
    ) -> int:
        entry = self._node(None, next_node)
        if max_count is syntax.MAXREPEAT:
            self.targets[entry].append(self._chain(body, entry, ignore_case))
        else:
            for _ in range(max_count - min_count):
                entry = self._node(
                    None, next_node, self._chain(body, entry, ignore_case)
                )
        for _ in range(min_count):
            entry = self._chain(body, entry, ignore_case)
        return entry


def _matching_bytes(opcode, value, ignore_case: bool) -> frozenset[int]:
    if opcode is syntax.LITERAL:
        return _matching_bytes(syntax.RANGE, (value, value), ignore_case)
    if opcode is syntax.RANGE:
        members = bytes(range(value[0], value[1] + 1))
        return _TEXT_BYTES.intersection(
            members + members.swapcase() if ignore_case else members
        )
    if opcode is syntax.NOT_LITERAL:
        return _TEXT_BYTES - _matching_bytes(syntax.LITERAL, value, ignore_case)
    if opcode is syntax.ANY:
        return _TEXT_BYTES - {ord("\n")}
    if opcode is syntax.IN:
        negated = value[0][0] is syntax.NEGATE
        members = frozenset().union(
            *(_matching_bytes(*item, ignore_case) for item in value[negated:])
        )
        return _TEXT_BYTES - members if negated else members
    raise ValueError(f"the automaton does not support {opcode} in a pattern")


def _determinise(
    nfa: _NFA, restart: frozenset[int]
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Convert an NFA to a DFA by subset construction over byte equivalence classes.

    The ``restart`` nodes are added to every subset so that a match can start at any position.
    """
    nodes_by_byte = [
        frozenset(
            node
            for node, byte_set in enumerate(nfa.reads)
            if byte_set and byte in byte_set
        )
        for byte in range(256)
    ]
    classes = {
        nodes: class_id for class_id, nodes in enumerate(dict.fromkeys(nodes_by_byte))
    }
    successors = [nfa.closure(targets) for targets in nfa.targets]
    subsets = [nfa.closure(nfa.entries)]
    state_ids, transitions = {subsets[0]: 0}, []
    while len(transitions) < len(subsets):
        subset, row = subsets[len(transitions)], []
        for nodes in classes:
            next_subset = restart.union(*(successors[node] for node in subset & nodes))
            if next_subset not in state_ids:
                state_ids[next_subset] = len(subsets)
                subsets.append(next_subset)
            row.append(state_ids[next_subset])
        transitions.append(row)
    accepts = [
        sum(1 << bit for bit, node in enumerate(nfa.exits) if node in subset)
        for subset in subsets
    ]
    mask_dtype = np.min_scalar_type((1 << len(nfa.exits)) - 1)
    return (
        bytes(map(classes.get, nodes_by_byte)),
        np.array(transitions),
        np.array(accepts, mask_dtype),
    )


def _minimise(
    classes: bytes, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Merge equivalent DFA states using partition refinement."""
    _, representatives, block_ids = np.unique(
        accepts, return_index=True, return_inverse=True
    )
    n_blocks = 0
    while len(representatives) > n_blocks:
        n_blocks = len(representatives)
        signatures = np.column_stack([block_ids, block_ids[transitions]])
        _, representatives, block_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    transitions = block_ids[transitions[representatives]].astype(np.int32)
    accepts = accepts[representatives]
    dead_states = np.flatnonzero(
        (transitions == np.arange(n_blocks)[:, None]).all(axis=1) & (accepts == 0)
    )
    return Automaton(
        classes,
        transitions,
        accepts,
        int(block_ids[0]),
        int(dead_states[0]) if dead_states.size else -1,
    )
