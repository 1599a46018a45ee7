"""A minimal acyclic transducer: maps each term of a sorted list to its position, sharing prefixes and endings."""

from __future__ import annotations

from collections.abc import Iterable
from os.path import commonprefix

#: Whether a term ends here, and for each next byte the terms passed over by it and the next state.
State = tuple[bool, dict[int, tuple[int, int]]]


def build(terms: Iterable[bytes]) -> tuple[int, list[State]]:
    """First state and all states for distinct ``terms`` in ascending order.

    States that accept the same endings are one state: once a later term has
    left a branch, its states can't change and are looked up among the
    finished ones (Daciuk et al., "Incremental Construction of Minimal
    Acyclic Finite-State Automata", 2000).
    """
    known, states, sizes = {}, [], []
    path, last = [[False, {}]], b""

    def finish(ends: bool, moves: dict[int, int]) -> int:
        at = known.setdefault((ends, tuple(moves.items())), len(states))
        if at == len(states):
            passed, out = int(ends), {}
            for byte, to in moves.items():
                out[byte] = (passed, to)
                passed += sizes[to]
            states.append((ends, out))
            sizes.append(passed)
        return at

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            done = finish(*path.pop())
            path[-1][1][last[len(path) - 1]] = done

    for term in terms:
        shared = len(commonprefix((last, term)))
        close(shared)
        path += [[False, {}] for _ in term[shared:]]
        path[-1][0], last = True, term
    close(0)
    return finish(*path.pop()), states


def position(start: int, states: list[State], term: bytes) -> int | None:
    """The place of ``term`` in the sorted list, from 0; None where it isn't in it."""
    at, place = start, 0
    for byte in term:
        move = states[at][1].get(byte)
        if move is None:
            return None
        place += move[0]
        at = move[1]
    return place if states[at][0] else None
