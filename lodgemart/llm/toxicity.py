"""Score texts for abuse from lexicon matches and the words around them.

A ``Lexicon`` finds abusive terms, also if misspelled or disguised. A window around each hit tells
whether it is quoted or aimed at someone, and a logistic model turns the hits into a score.
Labelled documents extend the lexicon, clear harmless look-alikes and adjust the weights.
"""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.llm.arrays import total
from lodgemart.llm.batches import PackedTexts, text_bytes, with_text_columns
from lodgemart.llm.disguises import Deobfuscator
from lodgemart.llm.frames import apply_preserving_columns
from lodgemart.llm.lexicon import STEM_WILDCARD, Lexicon
from lodgemart.llm.training import sample_labelled_texts
from lodgemart.sinks.scratch import materialize

# Common English insults, with which every lexicon starts.
INSULTS = tuple(
    """asshole bastard bitch cretin dimwit disgusting dumbass idiot imbecile jackass loser moron
    pathetic scum scumbag stupid worthless""".split()
)
# Ordinary words and names that lie within the allowed edits of those insults.
ALLOWLIST_WORDS = frozenset(
    """apathetic batch birch boron botch bustard butch closer cretan digesting discussing disguising
    disputing disrupting distrusting ditch fitch hitch idiom itch jackals laser loner lose loses
    lover lower mirthless mitch moon moran mormon morn morón pitch poser toothless witch wordless
    workless worthies worthiest worthiness""".split()
)
# The log-odds from which every text starts. Training leaves it alone, so that evidence of a kind
# that the labelled texts lack keeps its force.
BASE_LOG_ODDS = -4.0
# What each kind of evidence adds before any training. One plain or disguised insult is enough to
# reject a text; look-alikes or a quotation are not.
PRIOR_WEIGHTS = {
    "no_hit": 0.0,
    "plain": 8.0,
    "disguised": 6.0,
    "ambiguous": 5.0,
    "suspect": 4.75,
    "alike": 3.0,
    "aimed": 3.0,
    "quoted": 1.0,
    "density": 0.0,
}

_HITS_SCHEMA = """hits array<struct<
    start: int, end: int, word: string, term: string, kind: string, quoted: double, aimed: double
>>"""
_WINDOW_CHARACTERS, _WINDOW_WORDS = 160, 4
_OPEN_QUOTE = re.compile(
    r"""(?:^|[\s(:])(?:["'“‘„](?=\S|$)|«)(?:[^"'“”’»]|['’](?=\w))*$"""
)
_CLOSING_QUOTE = re.compile(r"""["'“”’»](?!\w)""")
_ONE_WORD_AT_MOST = re.compile(r"[^\w.!?\n]+(?:\w+[^\w.!?\n]+)?")
# Words that announce reported speech, and words that address the reader.
_REPORTED_SPEECH_CUES = set(
    "called calling calls quote said says slur term word wrote".split()
)
_SECOND_PERSON_CUES = set("bist eres toi tu u ur vous you your yourself".split())

# Shorter terms lie an edit away from ordinary words, or from numbers and codes read as letters.
_DISTINCT_LENGTH, _DISTINCT_UNMASKED_LENGTH = 6, 7
# What a slip in a stem or an ambiguous term adds to the density, against an exact use.
_SUSPECT_SHARE = 0.5

_STEM_LENGTHS = range(3, 9)
# The shares of a term's uses that must be toxic for it to be learned, and to be unambiguous.
_LEAST_PRECISION, _SURE_PRECISION = 0.7, 0.98
# A term is learned only if chance would give it so many toxic uses less often than this.
_SIGNIFICANCE_LEVEL = 1e-5
_MIN_TERM_SUPPORT = 2.5
_TERMS_PER_TEXT = 8
_PRIOR_STRENGTH = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, and weights in the order of ``PRIOR``.

    Unlike the ``terms``, the ``ambiguous`` ones also have innocent uses, so they count for less.
    ``harmless`` words merely look like terms.
    """

    terms: Sequence[str] = INSULTS
    ambiguous: frozenset[str] = frozenset()
    harmless: frozenset[str] = ALLOWLIST_WORDS
    weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())


class _Match(NamedTuple):
    start: int
    end: int
    edits: int
    term: str


class _Hit(NamedTuple):
    start: int
    end: int
    word: str
    term: str
    kind: str
    quoted: float
    aimed: float


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the ``hits`` in each whole ``text`` and its ``score``, the chance that it is abusive.

    A hit has code point offsets, its ``word`` and ``term``, and how surely it is ``quoted`` or
    ``aimed`` at someone. Its ``kind`` is ``plain``, ``ambiguous``, ``disguised``, ``alike`` or
    ``suspect``, which is a slip in a stem or an ambiguous term.

    Null and empty texts have no hits and the lowest score. Each row is scored alone, so repeated
    rows agree, other columns may be null and an empty table gives no rows. Columns named like the
    results are replaced. Of equally near terms the first in the alphabet is reported.
    """
    odds = sum(
        value * float(weight)
        for value, weight in zip(_feature_columns(), model.weights)
    )
    return _with_hits(docs, model).withColumn(
        "score", 1 / (1 + F.exp(-BASE_LOG_ODDS - odds))
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The rows that ``score_toxicity`` scores below the threshold, with their own columns alone."""
    is_clean = F.col("score") < threshold
    return apply_preserving_columns(
        docs, ["hits", "score"], lambda d: score_toxicity(d, model).filter(is_clean)
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seeds: Sequence[str] = INSULTS,
    max_examples: int = 20_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit a model to the texts of at most ``max_examples`` ids with a label ``toxic``.

    It learns at most ``max_terms`` terms and as many harmless words. Without labels the seeds and
    the prior weights remain.
    """
    examples = sample_labelled_texts(docs, labels, "toxic", max_examples)
    learned = _select_predictive_terms(examples, max_terms)
    terms = {
        *seeds,
        *(term for term, share in learned.items() if share >= _SURE_PRECISION),
    }
    model = ToxicityModel(sorted(terms), frozenset(learned.keys() - terms))
    hits = materialize(_with_hits(examples, model))

    def is_exact(hit: Column) -> Column:
        letters = F.rtrim(hit["term"], F.lit(STEM_WILDCARD))
        return hit["kind"].isin("plain", "ambiguous") & hit["word"].startswith(letters)

    misspelled = F.filter("hits", lambda hit: ~is_exact(hit))["word"]
    clean = F.count_if(~F.col("label"))
    toxic = F.count_if("label")
    harmless = (
        hits.select("label", F.explode(F.array_distinct(misspelled)).alias("word"))
        .groupBy("word")
        .agg((clean - toxic).alias("lead"))
        .filter(F.col("lead") > 1)
        .orderBy(F.desc("lead"), "word")
    )
    harmless = [row.word for row in harmless.take(max_terms)]
    model = replace(model, harmless=model.harmless.union(harmless))
    if harmless:
        # A word that is now cleared may have counted against its neighbours too.
        hits = _with_hits(hits.drop("hits"), model)
    cases = sorted(
        hits.select(F.col("label").cast("double"), *_feature_columns()).collect()
    )
    cases = np.array(cases, float).reshape(-1, 1 + len(PRIOR_WEIGHTS))
    weights = _fit_weights(cases[:, 1:], cases[:, 0])
    return replace(model, weights=weights)


def context_scores(text: str, start: int, end: int) -> tuple[float, float]:
    """How surely the word at this place is quoted, and how surely aimed at someone.

    Quotation marks around it or a ``>`` before its line are certain. Cue words count by nearness.
    """
    before = (
        text[max(start - _WINDOW_CHARACTERS, 0) : start].rpartition("\n")[2].lower()
    )
    after = text[end : end + _WINDOW_CHARACTERS].partition("\n")[0].lower()
    in_reply = before.startswith("> ") and len(before) < _WINDOW_CHARACTERS
    if in_reply or (_CLOSING_QUOTE.search(after) and _OPEN_QUOTE.search(before)):
        return 1.0, 0.0
    earlier = re.findall(r"\w+", re.split("[.!?]", before)[-1])[::-1]
    later = re.findall(r"\w+", re.split("[.!?]", after)[0])
    aimed = max(
        _cue_proximity(earlier, _SECOND_PERSON_CUES),
        _cue_proximity(later, _SECOND_PERSON_CUES),
    )
    return _cue_proximity(earlier, _REPORTED_SPEECH_CUES) * (1 - aimed), aimed


def _cue_proximity(words: list[str], cues: set[str]) -> float:
    distances = (at for at, word in enumerate(words[:_WINDOW_WORDS]) if word in cues)
    return 1 - (min(distances, default=_WINDOW_WORDS) / _WINDOW_WORDS) ** 2


def _classify_match(
    word: str, term: str, edits: int, model: ToxicityModel
) -> str | None:
    """A mask, the term's very letters or one slip in a long term show that a near miss is meant."""
    letters = term.removesuffix(STEM_WILDCARD)
    is_stem = term.endswith(STEM_WILDCARD)
    if word == term or (is_stem and not edits and word.startswith(letters)):
        return "ambiguous" if term in model.ambiguous else "plain"
    if word in model.harmless or not any(map(str.isalpha, word)):
        return None
    if not edits or not word.isalpha():
        return "ambiguous" if term in model.ambiguous else "disguised"
    slipped = word == f"{term}s" or (edits == 1 and len(letters) >= _DISTINCT_LENGTH)
    return (
        _classify_intentional_match(term, model)
        if slipped or set(word) == set(term)
        else "alike"
    )


def _classify_intentional_match(term: str, model: ToxicityModel) -> str:
    return (
        "suspect"
        if term.endswith(STEM_WILDCARD) or term in model.ambiguous
        else "disguised"
    )


def _promote_consecutive_lookalikes(
    text: str, hits: list[_Hit], model: ToxicityModel
) -> list[_Hit]:
    """Look-alikes of different terms in a row are meant, unless written like names."""
    alike = (
        hit
        for hit in hits
        if hit.kind == "alike" and not text[hit.start : hit.end].istitle()
    )
    meant = set()
    for first, second in pairwise(alike):
        if first.term != second.term and _ONE_WORD_AT_MOST.fullmatch(
            text, first.end, second.start
        ):
            meant |= {first, second}
    return [
        (
            hit._replace(kind=_classify_intentional_match(hit.term, model))
            if hit in meant
            else hit
        )
        for hit in hits
    ]


def _build_matcher(model: ToxicityModel) -> Callable[[np.ndarray], list[_Match]]:
    """Match the words of packed texts as written and as unmasked. The nearer reading counts."""
    lexicon = Lexicon([*model.terms, *model.ambiguous])
    unmasker = Deobfuscator()

    def listed(*columns: np.ndarray) -> list[_Match]:
        return [
            _Match(*place, lexicon.terms[at])
            for *place, at in np.stack(columns).T.tolist()
        ]

    def matches(points: np.ndarray) -> list[_Match]:
        letters, positions = unmasker.words(points)
        starts, ends, *found = lexicon.find(letters)
        unmasked = [
            match
            for match in listed(positions[starts], positions[ends], *found)
            if not match.edits
            or len(match.term.rstrip(STEM_WILDCARD)) >= _DISTINCT_UNMASKED_LENGTH
        ]
        nearest = []
        for match in sorted(listed(*lexicon.find(points)) + unmasked):
            if not nearest or match.start >= nearest[-1].end:
                nearest.append(match)
            elif match.edits < nearest[-1].edits:
                nearest[-1] = match
        return nearest

    return matches


def _with_hits(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    matches_in = _build_matcher(model)

    def find(encoded: list[bytes]) -> list[list]:
        texts = [text.decode(errors="replace") for text in encoded]
        packed = PackedTexts(texts)
        hits = [[] for _ in texts]
        matches = matches_in(packed.units)
        bounds = packed.bounds.tolist()
        for owner, match in zip(
            packed.owners([match.start for match in matches]), matches
        ):
            start = match.start - bounds[owner]
            end = match.end - bounds[owner]
            word = texts[owner][start:end].lower()
            if kind := _classify_match(word, match.term, match.edits, model):
                context = context_scores(texts[owner], start, end)
                hits[owner].append(_Hit(start, end, word, match.term, kind, *context))
        return [
            [
                _promote_consecutive_lookalikes(text, found, model)
                for text, found in zip(texts, hits)
            ]
        ]

    return with_text_columns(docs, find, _HITS_SCHEMA)


def _feature_columns() -> list[Column]:
    """The values that the weights apply to. Each further hit counts less than the one before."""

    def amount(share: Callable[[Column], Column]) -> Column:
        return total(F.transform("hits", share))

    def spoken(*kinds: str) -> Column:
        return amount(
            lambda hit: hit["kind"].isin(*kinds).cast("int") * (1 - hit["quoted"])
        )

    weighed = spoken("plain", "ambiguous") + _SUSPECT_SHARE * spoken("suspect")
    amounts = [
        *map(spoken, ("plain", "disguised", "ambiguous", "suspect")),
        # Any long text has scattered look-alikes by chance, so they count as one.
        F.least(spoken("alike"), F.lit(1.0)),
        amount(lambda hit: hit["aimed"]),
        amount(lambda hit: hit["quoted"]),
        weighed / (1 + F.length(text_bytes()) / 1000),
    ]
    return [(F.size("hits") == 0).cast("double"), *map(F.log1p, amounts)]


def _select_predictive_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """The words and stems that mark several unrelated toxic texts, with their toxic shares."""
    label, term = F.col("label"), F.col("term")
    words = F.regexp_extract_all(
        F.lower("text"), F.lit(r"[\p{L}\p{N}&&[\x00-\uFFFF]]{3,}"), 0
    )
    # Near copies mostly share the least hash of three words, and one text speaks for them all.
    firsts = F.sequence(F.lit(1), F.greatest(F.size("words") - 2, F.lit(1)))
    family = F.array_min(
        F.transform(firsts, lambda first: F.xxhash64(F.slice("words", first, 3)))
    )
    texts = materialize(
        examples.select("label", F.array_distinct(words).alias("words"))
        .groupBy("label", family.alias("family"))
        .agg(F.max("words").alias("words"))
    )
    uses = texts.select("label", "family", F.explode("words").alias("word"))
    counts = [F.count_if(label).alias("toxic"), F.count("*").alias("uses")]
    overall = uses.agg(*counts).first()
    if overall.toxic in (0, overall.uses):
        return {}

    share = F.col("toxic") / F.col("uses")
    usual = overall.toxic / overall.uses
    # Chernoff's bound on the chance of so high a share. The logarithm of zero is null.
    divergence = share * F.log(share / usual)
    divergence += F.zeroifnull((1 - share) * F.log((1 - share) / (1 - usual)))
    candidates = (
        _explode_terms(uses.groupBy("word").agg(*counts))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses"))
        .filter(share >= max(_LEAST_PRECISION, usual))
        .filter(F.col("uses") * divergence >= -math.log(_SIGNIFICANCE_LEVEL))
        .orderBy(F.desc("toxic"), "term")
        .take(max_terms)
    )
    concise = _drop_redundant_terms({row.term: row.toxic for row in candidates})
    # A text full of candidates is rather a copy that slipped through, so it counts for less.
    vote = F.least(F.lit(1.0), _TERMS_PER_TEXT / F.size("terms"))
    votes = (
        _explode_terms(uses.filter(label))
        .filter(term.isin(concise))
        .groupBy("family")
        .agg(F.collect_set("term").alias("terms"))
        .select(
            F.explode("terms").alias("term"), vote.cast("decimal(9,6)").alias("vote")
        )
        .groupBy("term")
        .agg(F.sum("vote").alias("votes"))
    )
    backed = {
        row.term for row in votes.filter(F.col("votes") >= _MIN_TERM_SUPPORT).collect()
    }
    return {
        row.term: row.toxic / (row.uses + 1) for row in candidates if row.term in backed
    }


def _explode_terms(rows: DataFrame) -> DataFrame:
    """One row for each ``word`` itself and for each of its stems."""
    word = F.col("word")
    stems = (
        F.when(
            F.length(word) > length,
            F.concat(word.substr(1, length), F.lit(STEM_WILDCARD)),
        )
        for length in _STEM_LENGTHS
    )
    return rows.withColumn("term", F.explode(F.array(word, *stems))).dropna(
        subset="term"
    )


def _drop_redundant_terms(uses: dict[str, int]) -> list[str]:
    """Drop the stems that one longer term mostly explains, then the terms that a stem covers."""

    def stems_of(term: str) -> set[str]:
        word = term.removesuffix(STEM_WILDCARD)
        return {
            word[:length] + STEM_WILDCARD
            for length in _STEM_LENGTHS
            if length < len(word)
        }

    explained = {
        stem
        for term, count in uses.items()
        for stem in stems_of(term) & uses.keys()
        if count >= 0.9 * uses[stem]
    }
    left = uses.keys() - explained
    return sorted(term for term in left if not stems_of(term) & left)


def _fit_weights(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression, pulled towards the prior. No hit may lower the score.

    Each step moves one weight by Newton's rule, damped so that it cannot overshoot far.
    """
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    weights = prior.copy()
    for _ in range(100):
        for at, values in enumerate(evidence.T):
            chance = 1 / (1 + np.exp(-BASE_LOG_ODDS - evidence @ weights))
            slope = values @ (toxic - chance) + _PRIOR_STRENGTH * (
                prior[at] - weights[at]
            )
            curvature = values**2 @ (chance * (1 - chance)) + _PRIOR_STRENGTH
            weights[at] += np.clip(slope / curvature, -0.5, 0.5)
            weights[1:] = np.maximum(weights[1:], 0)
    return tuple(weights.tolist())
