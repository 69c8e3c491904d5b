"""Toxicity by a weighted finite-state grammar over clauses.

Words are read as symbols: insult, threat, target, intent, negation and reported speech. Small
transducers rewrite them one after the other. The first reads a clause backwards and keeps only threats
with a person as their object ("kill you", not "kill the process"). Then reported speech marks what
someone else said, negation what is denied, and the last gives each match its weight, more if the clause
has a target. These three are composed into one automaton.

A document is judged by its worst passage: the weights matched there, for the passage's length. So an
abusive passage counts however long the text around it is, and single words spread over a long text
don't add up. Words that the labels don't confirm count only where they are dense. Of these, words with
a harmless sense, as in "garbage collection", count only in a clause with a target.

The word lists hold common English words. Words and word beginnings that mark toxic documents in any
language are added from a labelled sample, each with how surely it does.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from meterframe.llm.words import LOWER, Words, find_words, pieces, range_hashes

LEXICON = {
    "insult": "idiot idiots moron morons stupid loser losers scum pathetic worthless disgusting"
    " imbecile bastard bitch asshole retard retarded vermin subhuman dumbass".split(),
    "mild": "dumb trash garbage clown fool ugly filth filthy jerk".split(),
    "threat": "kill murder hurt stab shoot strangle beat destroy burn hang rape".split(),
    "death": "die".split(),
    "target": "you your yours yourself u ur him her them they he she people everyone".split(),
    "intent": "will gonna going shall ll should must want deserve deserves hope".split(),
    "negation": "not no never isn't aren't wasn't weren't don't doesn't won't wouldn't cannot can't nobody without".split(),
    "report": "said says wrote writes called calls quoted claims claimed reported told accused".split(),
}
SYMBOLS = ("none", *LEXICON)
MATCHED = ("insult", "mild", "threat", "death")

# Words after a negation, and after "said" and the like, that these still cover.
NEGATION_REACH = 3
REPORT_REACH = 7
# Words after a threatening verb among which its object is looked for.
OBJECT_REACH = 3
# Words of a passage.
PASSAGE = 250
# Passages up to this length count a match in full, longer ones in proportion less.
CONFIRMED_REACH, UNCONFIRMED_REACH = 125, 20
# What one match adds to the evidence of a passage; a sure insult alone gives 1 - exp(-1.4) = 0.75.
INSULT, DIRECT_INSULT, THREAT, WEAKENED = 1.4, 2.0, 1.6, 0.1
WEIGHT_UNITS = 1 << 32
# How surely a listed word marks a toxic document before any label is seen.
LISTED_STRENGTH = 0.6
STEM_SIZES = (4, 5, 6)
LEAST_STRENGTH = 0.8
# A term adds something if this share of its toxic documents has fewer than so many better terms.
ENOUGH_TERMS = 3
LEAST_NEW_SHARE = 0.3
# Labelled documents that words are learned from.
MOST_TRAINING_DOCS = 4000

_LETTERS = np.ones(256, dtype=bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), 39]] = False
_CLAUSE_END = np.zeros(256, dtype=np.int64)
_CLAUSE_END[list(b".!?;:\n")] = 1


@dataclass
class Transducer:
    """Arcs (state, symbol) -> (next state, output symbol, weight); without an arc a symbol passes."""

    start: object
    arcs: dict[tuple[object, str], tuple[object, str, float]] = field(default_factory=dict)

    def step(self, state: object, symbol: str) -> tuple[object, str, float]:
        return self.arcs.get((state, symbol), (state, symbol, 0.0))

    def states(self) -> set[object]:
        return {self.start, *(s for s, _ in self.arcs), *(a[0] for a in self.arcs.values())}

    def alphabet(self) -> set[str]:
        return {s for _, s in self.arcs} | {a[1] for a in self.arcs.values()}

    def then(self, other: Transducer) -> Transducer:
        """The composition: this transducer's output is the other's input; weights add up."""
        both = Transducer((self.start, other.start))
        symbols = set(SYMBOLS) | self.alphabet() | other.alphabet()
        for (a, b), symbol in product(product(self.states(), other.states()), symbols):
            to_a, middle, first = self.step(a, symbol)
            to_b, out, second = other.step(b, middle)
            both.arcs[(a, b), symbol] = ((to_a, to_b), out, first + second)
        return both


def objects() -> Transducer:
    """Read from the end of a clause: drops threats without a person shortly after them."""
    found = Transducer(0)
    for left in range(OBJECT_REACH + 1):
        for symbol in SYMBOLS:
            found.arcs[left, symbol] = (max(left - 1, 0), symbol, 0.0)
        found.arcs[left, "target"] = (OBJECT_REACH, "target", 0.0)
        found.arcs[left, "threat"] = (max(left - 1, 0), "threat" if left else "none", 0.0)
    return found


def grammar() -> Transducer:
    """Reported speech, then negation, then weights by target and intent."""
    reported = Transducer(0)
    for left in range(REPORT_REACH + 1):
        for symbol in SYMBOLS:
            reported.arcs[left, symbol] = (max(left - 1, 0), "weak" if left and symbol in MATCHED else symbol, 0.0)
        reported.arcs[left, "report"] = (REPORT_REACH, "none", 0.0)

    negated = Transducer(0)
    for left in range(NEGATION_REACH + 1):
        negated.arcs[left, "negation"] = (NEGATION_REACH, "none", 0.0)
        for symbol in ("none", "target", "intent", *MATCHED, "weak"):
            denied = "weak" if left and symbol in MATCHED else symbol
            negated.arcs[left, symbol] = (max(left - 1, 0), denied, 0.0)

    weighed = Transducer("plain")
    for state in ("plain", "target", "intent", "both"):
        weighed.arcs[state, "target"] = ("both" if state in ("intent", "both") else "target", "none", 0.0)
        weighed.arcs[state, "intent"] = ("both" if state in ("target", "both") else "intent", "none", 0.0)
        aimed = state in ("target", "both")
        weighed.arcs[state, "insult"] = (state, "match", DIRECT_INSULT if aimed else INSULT)
        weighed.arcs[state, "mild"] = (state, "match", INSULT if aimed else 0.0)
        # "I will hurt ..." threatens; the same verb without intent only tells.
        weighed.arcs[state, "threat"] = (state, "match", THREAT if state in ("intent", "both") else 0.0)
        # "You should die" wishes; without a target or intent it only tells.
        weighed.arcs[state, "death"] = (state, "match", THREAT if state == "both" else 0.0)
        weighed.arcs[state, "weak"] = (state, "match", WEAKENED)
    return reported.then(negated).then(weighed)


_OBJECTS, _GRAMMAR = objects(), grammar()


def clause_weights(symbols: list[str]) -> list[float]:
    """The weight of every word of one clause."""
    state, aimed = _OBJECTS.start, []
    for symbol in reversed(symbols):
        state, kept, _ = _OBJECTS.step(state, symbol)
        aimed.append(kept)
    state, out = _GRAMMAR.start, []
    for symbol in reversed(aimed):
        state, _, weight = _GRAMMAR.step(state, symbol)
        out.append(weight)
    return out


def _lowered(data: np.ndarray) -> np.ndarray:
    """Lower case for A-Z and for the accented Latin letters from U+00C0 to U+00DE."""
    out = LOWER[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    out[accented] += 32
    return out


def _read(words: Words) -> tuple[Words, list[np.ndarray]]:
    """Words of letters, and their hashes: of the whole word, then of its first 4, 5 and 6 bytes.

    A word no longer than a beginning has 0 there.
    """
    found = find_words(words.data, words.offsets, _LETTERS)
    data = _lowered(words.data)
    hashes = [range_hashes(data, found.starts, found.ends)]
    for size in STEM_SIZES:
        longer = found.ends - found.starts > size
        stems = range_hashes(data, found.starts, np.minimum(found.starts + size, found.ends))
        hashes.append(np.where(longer, stems ^ np.uint64(size), np.uint64(0)))
    return found, hashes


def _word_hash(word: str) -> int:
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return int(range_hashes(data, np.array([0]), np.array([len(data)]))[0])


@dataclass
class Lexicon:
    """Hashes of known words and beginnings in ascending order, with symbol number and strength."""

    hashes: np.ndarray
    symbols: np.ndarray
    strengths: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        return np.where(known, self.symbols[at], 0), np.where(known, self.strengths[at], 0.0)


def _without_followers(terms: np.ndarray, docs: np.ndarray, order: np.ndarray) -> list[int]:
    """Drops terms that only accompany better ones, such as any word of a toxic text with many copies.

    ``terms`` and ``docs`` are pairs of a term and a toxic document, sorted by term; ``order`` lists
    the terms, best first.
    """
    better = np.zeros(docs.max(initial=0) + 1, dtype=np.int64)
    kept = []
    for term in order.tolist():
        own = docs[np.searchsorted(terms, term) : np.searchsorted(terms, term, side="right")]
        if (better[own] < ENOUGH_TERMS).mean() >= LEAST_NEW_SHARE:
            kept.append(term)
            better[own] += 1
    return kept


def learn(texts: pa.Array, labels: np.ndarray) -> Lexicon:
    """The word lists, and terms of labelled texts that occur almost only in toxic ones.

    A term counts if at least 80 % of its documents are toxic (one clean document added), if that is
    not expected by chance for any term of the sample, and if it doesn't merely accompany better ones. Listed insults get their strength from the
    labels where these know them.
    """
    labels = np.asarray(labels, dtype=np.int64)
    terms = [np.zeros(0, dtype=np.uint64)]
    docs = [np.zeros(0, dtype=np.int64)]
    for lo, hi, words in pieces(texts):
        found, hashes = _read(words)
        text = np.repeat(np.arange(hi - lo), np.diff(found.bounds))
        for values in hashes:
            pairs = np.unique(np.stack([values, text.astype(np.uint64)], axis=1)[values > 0], axis=0)
            terms.append(pairs[:, 0])
            docs.append(lo + pairs[:, 1].astype(np.int64))
    distinct, which = np.unique(np.concatenate(terms), return_inverse=True)
    doc = np.concatenate(docs)
    bad = np.bincount(which, labels[doc], len(distinct))
    clean = np.bincount(which, minlength=len(distinct)) - bad
    base = (labels.sum() + 1) / (len(labels) + 2)
    strength = bad / (bad + clean + 1)
    share = bad / np.maximum(bad + clean, 1)
    lean = bad * np.log(np.maximum(share, 1e-9) / base) + clean * np.log(np.maximum(1 - share, 1e-9) / (1 - base))
    sure = (strength >= LEAST_STRENGTH) & (share > base) & (lean > np.log(20 * max(len(distinct), 1)))
    pairs = np.flatnonzero(sure[which] & (labels[doc] == 1))
    pairs = pairs[np.argsort(which[pairs], kind="stable")]
    best = np.flatnonzero(sure)[np.argsort(-lean[sure], kind="stable")]
    kept = _without_followers(which[pairs], doc[pairs], best)
    insult = SYMBOLS.index("insult")
    entries = {int(distinct[k]): (insult, float(strength[k])) for k in kept}
    seen = {int(h): k for k, h in enumerate(distinct)}
    for symbol, words in LEXICON.items():
        for word in words:
            key, prior = _word_hash(word), LISTED_STRENGTH
            if symbol in MATCHED:
                k = seen.get(key)
                counts = (0, 0) if k is None else (bad[k], clean[k])
                # Five documents stand for the list's own weight.
                prior = (counts[0] + 5 * LISTED_STRENGTH) / (counts[0] + counts[1] + 5)
            confirmed = symbol == "mild" and prior >= LEAST_STRENGTH
            entries[key] = (insult if confirmed else SYMBOLS.index(symbol), float(prior))
    hashes = np.array(sorted(entries), dtype=np.uint64)
    return Lexicon(
        hashes, np.array([entries[int(h)][0] for h in hashes]), np.array([entries[int(h)][1] for h in hashes])
    )


def evidence(words: Words, lexicon: Lexicon) -> np.ndarray:
    """The weights matched in the worst passage of each text, for the passage's length."""
    found, hashes = _read(words)
    symbols, strengths = lexicon.find(hashes[0])
    for values in hashes[1:]:
        more, strength = lexicon.find(values)
        better = (symbols == 0) & (strength > strengths)
        symbols, strengths = np.where(better, more, symbols), np.where(better, strength, strengths)
    out = np.zeros(len(words.offsets) - 1)
    hot = np.flatnonzero(np.isin(symbols, [SYMBOLS.index(s) for s in MATCHED]))
    if len(hot) == 0:
        return out
    text = np.searchsorted(found.bounds, hot, side="right") - 1
    clauses = np.concatenate([[0], np.cumsum(_CLAUSE_END[words.data])])[found.starts]
    starts = np.maximum(np.searchsorted(clauses, clauses[hot]), found.bounds[text])
    ends = np.minimum(np.searchsorted(clauses, clauses[hot], side="right"), found.bounds[text + 1])
    weights = np.zeros(len(symbols))
    for start, end in np.unique(np.stack([starts, ends], axis=1), axis=0).tolist():
        weights[start:end] = clause_weights([SYMBOLS[s] for s in symbols[start:end]])
    length = np.minimum(np.diff(found.bounds), PASSAGE)[text]
    reach = np.where(strengths[hot] >= LEAST_STRENGTH, CONFIRMED_REACH, UNCONFIRMED_REACH)
    values = weights[hot] * strengths[hot] * np.minimum(1, reach / length)
    # The worst passage starts with a match. Whole numbers keep sums free of what other texts hold.
    sums = np.concatenate([[0], np.cumsum(np.rint(values * WEIGHT_UNITS).astype(np.int64))])
    last = np.searchsorted(hot, np.minimum(hot + PASSAGE, found.bounds[text + 1]))
    np.maximum.at(out, text, (sums[last] - sums[:-1]) / WEIGHT_UNITS)
    return out


def score(text: Column, lexicon: Lexicon) -> Column:
    """How toxic each whole text is, from 0 to 1; 0 for a null or empty text and one without matches."""

    def run(texts: pa.Array) -> pa.Array:
        parts = [evidence(words, lexicon) for _, _, words in pieces(texts)]
        return pa.array(1 - np.exp(-np.concatenate(parts)) if parts else np.zeros(0))

    return F.arrow_udf(run, "double").asNondeterministic()(text)
