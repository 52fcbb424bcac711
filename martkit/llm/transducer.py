"""A vocabulary as a minimal acyclic transducer: terms in, lexicographic ordinals out.

Equal endings of terms share their states. Every arc carries the number of terms that come before those
it leads to, so the numbers along a term's path add up to its place among all terms. Terms are bytes, and
their order is that of the bytes.
"""

from __future__ import annotations

import io
from collections.abc import Iterable

import numpy as np


class Transducer:
    """Arcs sorted by ``state * 256 + byte``, each with its target and gain; ``final`` marks states where a term ends."""

    FIELDS = ("arcs", "targets", "gains", "final")

    def __init__(self, **fields: np.ndarray):
        for name in self.FIELDS:
            setattr(self, name, fields[name])

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """``terms`` must be sorted and distinct.

        States are closed once no later term can pass them. A closed state that equals an earlier one is
        replaced by it, which keeps the whole minimal.
        """
        numbers: dict[tuple, int] = {}
        size: list[int] = []
        path: list[tuple[bool, list]] = [(False, [])]  # the states of the last term: is it final, arcs so far
        last = b""

        def close(depth: int) -> None:
            while len(path) > depth:
                final, arcs = path.pop()
                state = (final, *arcs)
                number = numbers.setdefault(state, len(size))
                if number == len(size):
                    size.append(final + sum(size[target] for _, target in arcs))
                if path:
                    path[-1][1].append((last[len(path) - 1], number))

        for term in terms:
            shared = 0
            while shared < min(len(last), len(term)) and last[shared] == term[shared]:
                shared += 1
            close(shared + 1)
            path += [(False, []) for _ in term[shared:]]
            path[-1] = (True, path[-1][1])
            last = term
        close(0)

        arcs, targets, gains, final = [], [], [], []
        for number, (ends, *outward) in enumerate(numbers):
            before = int(ends)
            final.append(ends)
            for byte, target in outward:
                arcs.append(number * 256 + byte)
                targets.append(target)
                gains.append(before)
                before += size[target]
        return cls(arcs=np.array(arcs, np.int64), targets=np.array(targets, np.int64), gains=np.array(gains, np.int64),
                   final=np.array(final, bool))

    def ordinals(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Place of each term ``data[start:start + length]`` in the vocabulary, -1 if it is not in it.

        All terms take their next step together.
        """
        place = np.zeros(len(starts), np.int64)
        state = np.full(len(starts), len(self.final) - 1)  # the start was closed last
        moving, depth = np.flatnonzero(lengths > 0), 0
        while len(moving) and len(self.arcs):
            key = state[moving] * 256 + data[starts[moving] + depth]
            arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            known = self.arcs[arc] == key
            state[moving] = np.where(known, self.targets[arc], -1)
            place[moving] += self.gains[arc]
            depth += 1
            moving = moving[known & (lengths[moving] > depth)]
        return np.where((state >= 0) & self.final[state], place, -1)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{name: getattr(self, name) for name in self.FIELDS})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Transducer:
        with np.load(io.BytesIO(data)) as fields:
            return cls(**fields)
