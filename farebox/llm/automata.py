"""Probabilistic automata inferred from example strings by merging prefix-tree states.

The prefix tree of all examples is folded state by state: two states become one when their
ending and branching frequencies agree within Hoeffding's bound, and so do all states that
the same symbols reach from them. Loops appear where the examples repeat themselves, so the
automaton also gives likelihoods to strings that it has never seen.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, field


def symbol(char: str) -> str:
    """Characters of a kind count as one symbol: digits, hexadecimal letters, others by case."""
    if char.isdigit():
        return "9"
    if char.isalpha():
        kind = "h" if char in "abcdefABCDEF" else "z"
        return kind.upper() if char.isupper() else kind
    return char


@dataclass(eq=False)
class _State:
    visits: int = 0
    ends: int = 0
    arcs: dict[str, list] = field(default_factory=dict)  # symbol: [times taken, state]


def _prefix_tree(examples: list[str]) -> _State:
    root = _State()
    for text in examples:
        state = root
        state.visits += 1
        for char in map(symbol, text):
            arc = state.arcs.setdefault(char, [0, None])
            arc[0] += 1
            arc[1] = state = arc[1] or _State()
            state.visits += 1
        state.ends += 1
    return root


def _compatible(left: _State, right: _State, slack: float) -> bool:
    pairs = [(left, right)]
    while pairs:
        a, b = pairs.pop()
        bound = slack * (a.visits ** -0.5 + b.visits ** -0.5)
        if abs(a.ends / a.visits - b.ends / b.visits) > bound:
            return False
        for char in a.arcs.keys() | b.arcs.keys():
            x, y = a.arcs.get(char, (0, None)), b.arcs.get(char, (0, None))
            if abs(x[0] / a.visits - y[0] / b.visits) > bound:
                return False
            if x[0] and y[0]:
                pairs.append((x[1], y[1]))
    return True


def _fold(into: _State, tree: _State) -> None:
    pairs = [(into, tree)]
    while pairs:
        a, b = pairs.pop()
        a.visits += b.visits
        a.ends += b.ends
        for char, (times, state) in b.arcs.items():
            if char in a.arcs:
                a.arcs[char][0] += times
                pairs.append((a.arcs[char][1], state))
            else:
                a.arcs[char] = [times, state]


@dataclass(frozen=True)
class Automaton:
    """States as (log-probability to end, {symbol: (log-probability, next state)}); 0 is the start."""

    states: tuple[tuple[float, dict[str, tuple[float, int]]], ...]

    def likelihood(self, text: str) -> float:
        """Mean log-probability of a symbol of ``text``, its end included; -inf if impossible."""
        total, at = 0.0, 0
        for char in map(symbol, text):
            step = self.states[at][1].get(char)
            if step is None:
                return -math.inf
            total += step[0]
            at = step[1]
        return (total + self.states[at][0]) / (len(text) + 1)

    def likely_parts(self, text: str, cuts: list[int], threshold: float, fits: Callable[[int, int], bool]) -> list[tuple[int, int]]:
        """The parts of ``text`` from one of the ascending ``cuts`` to another that ``fits`` allows
        and whose likelihood reaches ``threshold``: leftmost first, each as long as can be.

        A part is likely enough if its symbols' gains over the threshold add up to zero or more.
        ``best`` remembers the most that can still be gained from a place and state, so that
        starts which meet are followed once.
        """
        symbols, ends, found, free = list(map(symbol, text)), set(cuts), [], 0
        best: dict[tuple[int, int], float] = {}

        def most(at: int, state: int) -> float:
            path = []
            while (at, state) not in best:
                step = self.states[state][1].get(symbols[at]) if at < len(symbols) else None
                path.append((at, state, step[0] - threshold if step else -math.inf))
                if step is None:
                    gain = -math.inf
                    break
                at, state = at + 1, step[1]
            else:
                gain = best[at, state]
            for at, state, more in reversed(path):
                gain = best[at, state] = max(gain + more, self.states[state][0] - threshold if at in ends else -math.inf)
            return gain

        for start in cuts:
            at, state, gained, end = start, 0, 0.0, None
            while start >= free and gained + most(at, state) >= -1e-9:
                if at in ends and gained + self.states[state][0] - threshold >= -1e-9 and fits(start, at):
                    end = at
                step = self.states[state][1].get(symbols[at]) if at < len(symbols) else None
                if step is None:
                    break
                at, state, gained = at + 1, step[1], gained + step[0] - threshold
            if end is not None:
                found.append((start, end))
                free = end
        return found


def infer(examples: list[str], alpha: float = 0.05) -> Automaton:
    """The automaton of ``examples``; a smaller ``alpha`` merges more states."""
    slack = math.sqrt(0.5 * math.log(2 / alpha))
    root = _prefix_tree(examples)
    kept, waiting = [root], deque((root, char) for char in sorted(root.arcs))
    while waiting:
        parent, char = waiting.popleft()
        state = parent.arcs[char][1]
        if any(state is k for k in kept):
            continue
        for other in kept:
            if _compatible(other, state, slack):
                parent.arcs[char][1] = other
                _fold(other, state)
                waiting.extend((k, c) for k in kept for c in sorted(k.arcs) if not any(k.arcs[c][1] is x for x in kept))
                break
        else:
            kept.append(state)
            waiting.extend((state, c) for c in sorted(state.arcs))
    number = {id(state): n for n, state in enumerate(kept)}
    log = lambda part, whole: math.log(part / whole) if part else -math.inf
    return Automaton(tuple((log(s.ends, s.visits), {c: (log(n, s.visits), number[id(t)]) for c, (n, t) in s.arcs.items()})
                           for s in kept))
