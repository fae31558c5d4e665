"""The cheapest edits that turn a list of turns into a well-formed conversation.

Well formed is: nothing, or user and assistant turns that alternate from a user turn to an assistant
turn, after at most one system turn. Each turn is one letter: its role's initial (`s`, `u`, `a`, else
`o`), upper case if its text breaks off, or `x` if it must go. An edit is one letter too: `K` keeps a
turn, `R` makes it a user or assistant turn, `D` deletes it, `I` inserts an empty one before the next.

The search is Hirschberg's: costs computed forward from the beginning and backward from the end meet in
the middle, the best crossing there fixes the state of both halves, and each half is solved alone.
Memory is one cost for each of the four states, whatever the length. Among the cheapest edits those
with the least letters in ASCII order win: the forward pass also carries the order of its states' edits,
and as edits of the same turns never begin one another, that order decides the crossing.
"""

from __future__ import annotations

from functools import cache, lru_cache

#: What the turns so far end in: nothing yet, a system, a user or an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = STATES = range(4)
REROLE, DELETE, INSERT, BROKEN_OFF = 2, 3, 2, 1
NEVER = 1 << 60
#: State after the one role, user or assistant, that may follow.
FOLLOWING = (USER, USER, ASSISTANT, USER)
#: (cost, place in the ASCII order of edits) for each state.
Vector = tuple[tuple[int, int], ...]
BEGINNING: Vector = ((0, 0), (NEVER, 9), (NEVER, 9), (NEVER, 9))
#: Cost of ending a conversation in each state: a user turn lacks an answer, a system turn both.
ENDING = (0, 2 * INSERT, INSERT, 0)


@cache
def moves(kind: str) -> tuple[tuple[int, int, int, str], ...]:
    """(state before, state after, cost, edits) of the best ways to pass one turn."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in STATES:
        state = before
        for inserts in range(3):
            ways = [(state, DELETE, "D")]
            if kind != "x":
                extra = BROKEN_OFF if kind.isupper() else 0
                ways.append((FOLLOWING[state], REROLE + extra, "R"))
                role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(kind.lower())
                if role == FOLLOWING[state] or (role == SYSTEM and state == EMPTY):
                    ways.append((role, extra, "K"))
            for after, cost, edit in ways:
                way = (cost + inserts * INSERT, "I" * inserts + edit)
                best[before, after] = min(way, best.get((before, after), (NEVER, "")))
            state = FOLLOWING[state]
    return tuple((before, after, *way) for (before, after), way in best.items())


def ranked(ways: list[tuple[int, int, tuple]]) -> tuple[int, Vector]:
    """From (state, cost, order of edits): the least cost, and each state's cost above it with its place."""
    best: dict[int, tuple[int, tuple]] = {}
    for state, cost, order in ways:
        best[state] = min((cost, order), best.get(state, (NEVER, ())))
    least = min(cost for cost, _ in best.values())
    places = {state: i for i, state in enumerate(sorted(best, key=lambda s: best[s][1]))}
    return least, tuple((best[s][0] - least, places[s]) if s in best else (NEVER, 9) for s in STATES)


@cache
def forward(vector: Vector, kind: str) -> tuple[int, Vector]:
    """The vector after one more turn, less its least cost, which comes with it."""
    return ranked([(after, vector[before][0] + cost, (vector[before][1], edits))
                   for before, after, cost, edits in moves(kind) if vector[before][0] < NEVER])


@cache
def backward(costs: tuple[int, ...], kind: str) -> tuple[int, ...]:
    """Costs of the states before a turn, from those after it; only their differences count."""
    before_turn = [NEVER] * 4
    for before, after, cost, _ in moves(kind):
        before_turn[before] = min(before_turn[before], costs[after] + cost)
    least = min(before_turn)
    return tuple(min(c - least, NEVER) for c in before_turn)


def passed(kinds: str, vector: Vector) -> tuple[int, Vector]:
    """(cost, vector) after all of `kinds`."""
    total = 0
    for kind in kinds:
        cost, vector = forward(vector, kind)
        total += cost
    return total, vector


def only(state: int) -> tuple[int, ...]:
    """Costs at an end where nothing but `state` will do."""
    return tuple(0 if s == state else NEVER for s in STATES)


def solve(kinds: str, start: int, end: tuple[int, ...]) -> tuple[str, int]:
    """(edits, state reached) of the best way from `start` through `kinds` to an end with these costs."""
    if not kinds:
        return "", start
    if len(kinds) == 1:
        _, edits, state = min((cost + end[after], edits, after)
                              for before, after, cost, edits in moves(kinds) if before == start)
        return edits, state
    middle = len(kinds) // 2
    left = passed(kinds[:middle], tuple((0, 0) if s == start else (NEVER, 9) for s in STATES))[1]
    right = end
    for kind in reversed(kinds[middle:]):
        right = backward(right, kind)
    crossing = min(STATES, key=lambda s: (left[s][0] + right[s], left[s][1]))
    first, _ = solve(kinds[:middle], start, only(crossing))
    second, state = solve(kinds[middle:], crossing, end)
    return first + second, state


@lru_cache(1 << 14)
def edits_of(kinds: str, start: int = EMPTY, end: int | None = None) -> str:
    """The cheapest edits from state `start` to state `end`, or to the end of the conversation."""
    edits, state = solve(kinds, start, ENDING if end is None else only(end))
    return edits if end is not None else edits + "I" * (ENDING[state] // INSERT)


def cost_of(kinds: str, edits: str) -> int:
    """What `edits` of `kinds` cost."""
    prices = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
    kept = [kind for kind, edit in zip(kinds, edits.replace("I", "")) if edit != "D"]
    return sum(prices[e] for e in edits) + BROKEN_OFF * sum(kind.isupper() for kind in kept)


def summary(kinds: str) -> list[int]:
    """Costs and places from each state to each: 32 numbers that stand for a long run of turns."""
    out: list[int] = []
    for start in STATES:
        total, vector = passed(kinds, tuple((0, 0) if s == start else (NEVER, 9) for s in STATES))
        out += [n for cost, place in vector for n in (min(total + cost, NEVER), place)]
    return out


def borders(summaries: list[list[int]]) -> list[tuple[int, int | None]]:
    """(start, end) states of consecutive runs of one conversation; the last run's end stays open."""
    vector, origins = BEGINNING, []
    for numbers in summaries:
        ways = []
        for before in STATES:
            for after in STATES:
                cost, place = numbers[8 * before + 2 * after:8 * before + 2 * after + 2]
                if vector[before][0] < NEVER and cost < NEVER:
                    ways.append((after, vector[before][0] + cost, (vector[before][1], place, before)))
        origins.append({state: min((cost, order) for s, cost, order in ways if s == state)[1][2]
                        for state in {s for s, _, _ in ways}})
        vector = ranked(ways)[1]
    state = min(STATES, key=lambda s: (vector[s][0] + ENDING[s], vector[s][1]))
    out: list[tuple[int, int | None]] = []
    for origin in reversed(origins):
        out.append((origin[state], state if out else None))
        state = origin[state]
    return out[::-1]
