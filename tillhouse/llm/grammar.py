"""Rule-based abuse detection using a composition of five weighted finite-state transducers.

The composed transducer reads one symbol per word. A path through a clause tags at most one insult or threat, and
its weight is the product of the weights each transducer gives that match. A clause's score is that of its best path.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

# Input symbols (word classes), plus the two output tags for a matched insult or threat.
SYMBOLS = range(13)
(
    WORD,
    INSULT,
    SLIGHT,
    VIOLENCE,
    INTENT,
    TARGET,
    NEGATOR,
    REPORTING,
    QUOTE,
    PAUSE,
    STOP,
    ABUSE,
    MENACE,
) = SYMBOLS
CLAUSE_DELIMITERS = (PAUSE, STOP)
MATCH_TAGS = (ABUSE, MENACE)
MATCHABLE_SYMBOLS = (INSULT, SLIGHT, VIOLENCE)
TAG_LABELS = {ABUSE: "insult", MENACE: "threat"}

# Words for each symbol in English, German, French and Spanish. A slight is offensive only when aimed at someone.
SEED_LEXICON = {
    INSULT: "arschloch asshole bastard connard cretin crétin dumbass dummkopf gilipollas idiot idiota idiots "
    "imbecile imbécil imbécile moron morons salaud scumbag",
    SLIGHT: "cerdo coward creep dumb dumm failure fool freak liar pig schwein stupide tonto ugly useless",
    VIOLENCE: "hurt kill matar murder punch shoot stab strangle töten tuer umbringen",
    INTENT: "going gonna shall should vais voy werde will",
    TARGET: "dich dir du te toi tu tú usted vous you your yours yourself yourselves",
    NEGATOR: "hardly jamais kein keine never nicht no nobody not nunca pas",
    REPORTING: "alleged called claimed dijo disait escribió nannte quoted reported said sagte says schrieb wrote",
    QUOTE: '"',
    PAUSE: ", ; :",
    STOP: ". ! ?",
}

SCOPE_WORDS = 4
"""Number of following words that a target, intent or negator applies to, within its clause."""

SLIGHT_WEIGHT = 0.8
STATED_THREAT_WEIGHT = 0.95
INCITEMENT_WEIGHT = 0.7
NEGATED_WEIGHT = 0.25
REPORTED_SPEECH_WEIGHT = 0.35
UNTARGETED_WEIGHTS = {ABUSE: 0.75, MENACE: 0.3}

Arc = tuple[Hashable, Hashable, float]
"""A transition: next state, output symbol and weight."""

ArcFunction = Callable[[Hashable, int], Iterable[Arc]]


class Transducer:
    """A weighted FST. ``arcs[state][symbol]`` lists transitions; state ids follow discovery order from start (0)."""

    def __init__(self, start: Hashable, arc_fn: ArcFunction):
        states, state_ids = [start], {start: 0}

        def get_id(state: Hashable) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        self.arcs: list[list[list[Arc]]] = []
        for state in states:
            self.arcs.append(
                [
                    [(get_id(dest), *rest) for dest, *rest in arc_fn(state, symbol)]
                    for symbol in SYMBOLS
                ]
            )

    def then(self, other: "Transducer") -> "Transducer":
        """Return the composition that applies ``other`` to the output of this transducer."""

        def compose_arcs(state_pair: tuple[int, int], symbol: int) -> Iterator[Arc]:
            for next_state, intermediate, weight in self.arcs[state_pair[0]][symbol]:
                for other_next_state, output, other_weight in other.arcs[state_pair[1]][
                    intermediate
                ]:
                    yield (next_state, other_next_state), output, weight * other_weight

        return Transducer((0, 0), compose_arcs)


def _update_scope(remaining: int, symbol: int, trigger: int) -> int:
    return (
        SCOPE_WORDS
        if symbol == trigger
        else 0 if symbol in CLAUSE_DELIMITERS else max(remaining - 1, 0)
    )


def _insult_arcs(since_target: int, symbol: int) -> Iterator[Arc]:
    """Optionally tag an insult anywhere, or a slight within the scope of a target ("you are a pig")."""
    next_state = _update_scope(since_target, symbol, TARGET)
    yield next_state, symbol, 1.0
    if symbol == INSULT:
        yield next_state, ABUSE, 1.0
    elif symbol == SLIGHT and since_target:
        yield next_state, ABUSE, SLIGHT_WEIGHT


def _threat_arcs(since_intent: int | None, symbol: int) -> Iterator[Arc]:
    """Optionally tag violence after stated intent ("I will stab") or directly before a target ("kill yourself")."""
    if since_intent is None:
        if symbol == TARGET:
            yield 0, symbol, 1.0
        return
    next_state = _update_scope(since_intent, symbol, INTENT)
    yield next_state, symbol, 1.0
    if symbol == VIOLENCE:
        yield (
            (next_state, MENACE, STATED_THREAT_WEIGHT)
            if since_intent
            else (None, MENACE, INCITEMENT_WEIGHT)
        )


def _negation_arcs(since_negator: int, symbol: int) -> Iterator[Arc]:
    """Down-weight a negated match ("you are not an idiot")."""
    weight = NEGATED_WEIGHT if since_negator and symbol in MATCH_TAGS else 1.0
    yield _update_scope(since_negator, symbol, NEGATOR), symbol, weight


def _reported_speech_arcs(state: tuple[bool, bool], symbol: int) -> Iterator[Arc]:
    """Down-weight a match inside quotation marks, or after a reporting verb in the same sentence."""
    quoted, reported = state
    weight = (
        REPORTED_SPEECH_WEIGHT if (quoted or reported) and symbol in MATCH_TAGS else 1.0
    )
    yield (
        quoted != (symbol == QUOTE),
        symbol == REPORTING or (reported and symbol != STOP),
    ), symbol, weight


def _target_arcs(state: tuple[int | None, bool], symbol: int) -> Iterator[Arc]:
    """Allow one match per clause and emit its label at the clause end, down-weighted if there is no target."""
    tag, has_target = state
    if symbol in CLAUSE_DELIMITERS and tag is not None:
        yield (None, False), TAG_LABELS[tag], (
            1.0 if has_target else UNTARGETED_WEIGHTS[tag]
        )
    elif symbol in CLAUSE_DELIMITERS:
        yield (None, False), symbol, 1.0
    elif symbol not in MATCH_TAGS:
        yield (tag, has_target or symbol == TARGET), symbol, 1.0
    elif tag is None:
        yield (symbol, has_target), symbol, 1.0


def build_cascade() -> list[Transducer]:
    """Build the five transducers in order, each consuming the output of the previous one."""
    return [
        Transducer(0, _insult_arcs),
        Transducer(0, _threat_arcs),
        Transducer(0, _negation_arcs),
        Transducer((False, False), _reported_speech_arcs),
        Transducer((None, False), _target_arcs),
    ]


def build_abuse_grammar() -> Transducer:
    """Compose the cascade into a single transducer."""
    return reduce(Transducer.then, build_cascade())


class Clause(NamedTuple):
    """A matched clause: the positions of its first word and closing delimiter, its label and its weight."""

    start: int
    end: int
    kind: str
    weight: float


def match_clauses(
    grammar: Transducer, symbols: list[int], strengths: list[float]
) -> Iterator[Clause]:
    """Yield the best-scoring match of each clause that has one. Insult weights are scaled by the word's strength."""
    paths, start = {0: 1.0}, 0
    for position, symbol in enumerate([*symbols, STOP]):
        next_paths: dict[int, float] = {}
        candidates = []
        for state, path_weight in paths.items():
            for next_state, output, weight in grammar.arcs[state][symbol]:
                weight *= (
                    path_weight * strengths[position]
                    if output == ABUSE
                    else path_weight
                )
                if isinstance(output, str):
                    candidates.append((weight, output))
                elif weight > next_paths.get(next_state, 0.0):
                    next_paths[next_state] = weight
        paths = next_paths
        if candidates:
            weight, kind = max(candidates)
            yield Clause(start, position, kind, weight)
        if symbol in CLAUSE_DELIMITERS:
            start = position + 1
