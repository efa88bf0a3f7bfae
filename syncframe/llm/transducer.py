"""A minimal acyclic transducer: a sorted vocabulary as a graph whose paths spell the terms.

Equal endings share their states.  Every step says how many terms it passes over, so the steps of a term add up to
its ordinal in the sorted vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class Transducer:
    """`steps` are sorted keys (state * 256 + byte), each with a target state and the terms passed over."""

    def __init__(self, steps: np.ndarray, targets: np.ndarray, passed: np.ndarray, final: np.ndarray, root: int):
        self.steps, self.targets, self.passed, self.final, self.root = steps, targets, passed, final, root

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """From distinct terms in byte order."""
        known: dict[tuple, int] = {}
        sizes: list[int] = []
        steps, targets, passed, final = [], [], [], []

        def state(ends: bool, ways: list[tuple[int, int]]) -> int:
            """The state with these ways on; there is one for each set of endings."""
            key = (ends, *ways)
            if key not in known:
                known[key] = number = len(sizes)
                before = int(ends)
                for byte, target in ways:
                    steps.append(number * 256 + byte)
                    targets.append(target)
                    passed.append(before)
                    before += sizes[target]
                sizes.append(before)
                final.append(ends)
            return known[key]

        open_states: list[list] = [[False, []]]  # along the last term
        last = b""

        def close(depth: int) -> None:
            while len(open_states) > depth + 1:
                number = state(*open_states.pop())
                open_states[-1][1].append((last[len(open_states) - 1], number))

        for term in terms:
            shared = 0
            while shared < min(len(term), len(last)) and term[shared] == last[shared]:
                shared += 1
            close(shared)
            open_states.extend([False, []] for _ in term[shared:])
            open_states[-1][0] = True
            last = term
        close(0)
        root = state(*open_states[0])
        return cls(np.array(steps, np.int64), np.array(targets, np.int64), np.array(passed, np.int64), np.array(final, bool), root)

    def ordinals(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The ordinal of each term data[start:end], or -1; all terms take a step at a time."""
        found = np.full(len(starts), -1, np.int64)
        active = np.arange(len(starts))
        state, passed, at = np.full(len(starts), self.root), np.zeros(len(starts), np.int64), starts.astype(np.int64)
        while len(active):
            over = at == ends[active]
            stop = over & self.final[state]
            found[active[stop]] = passed[stop]
            active, state, passed, at = active[~over], state[~over], passed[~over], at[~over]
            if not len(active) or not len(self.steps):
                break
            key = state * 256 + data[at]
            step = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            hit = self.steps[step] == key
            step = step[hit]
            active, state, passed, at = active[hit], self.targets[step], passed[hit] + self.passed[step], at[hit] + 1
        return found
