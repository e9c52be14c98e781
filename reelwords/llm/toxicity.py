"""Toxicity scoring from fuzzy lexicon hits, each weighted by its context window.

A hit adds its term's weight, multiplied by a context score between 0 and 1, to the document's log-odds. The context
score is low when the term is quoted or discussed, and high when it is directed at someone. A misspelled hit is
down-weighted according to how many benign words resemble its term. The lexicon and all weights are learned from
labelled documents; cues absent from the training data keep their prior weights.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
    xxhash64,
)

from reelwords.llm.arrays import sizes_to_offsets, expand_segments
from reelwords.llm.frames import (
    make_text_array_udf,
    map_chunks,
    make_text_udf,
    text_or_empty,
)
from reelwords.llm.lexicon import STEM_WILDCARD, LexiconAutomaton
from reelwords.llm.words import WORD_RE, TokenizedTexts
from reelwords.scaling import first_per_group
from reelwords.sources.folders import materialized

# Prior log-odds that a hit is abusive ("plain"), and the prior adjustment for each cue in its context window.
CUE_PRIORS = {
    "plain": 2.0,
    "quoted": -5.0,
    "reported": -3.0,
    "addressed": 1.0,
    "exclaimed": 0.5,
}

# Words that report or discuss speech, and words that address a person, in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "said says wrote writes called quote quoted word words term insult slur means "
    "sagte schrieb nannte zitat wort begriff dit écrit citation mot terme dijo escribió llamó cita palabra".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein euch tu toi vous tú eres usted".split()
)

WINDOW_WORDS = 5
QUOTE_WINDOW_WORDS = 25

_QUOTATION_RE = re.compile(
    r"""(?<!\w)(?:"[^"\n]*"|'[^\n]*?'|“[^”\n]*”|„[^“”\n]*[“”]|‘[^\n]*?’|«[^»\n]*»)(?!\w)|\n *>.*"""
)
_CUES_SCHEMA = "quoted boolean, reported boolean, addressed boolean, exclaimed boolean"
_HIT_SCHEMA = f"n int, word string, term int, edits int, {_CUES_SCHEMA}"
_COUNT_CHUNK_BYTES = 8 << 20
_MAX_TERM_CHARS = 40
_STEM_CHARS = 5
_MIN_LOG_LIKELIHOOD_RATIO = 6.0
_SPARSITY, _MIN_TERM_WEIGHT = 0.1, 0.5
# Without evidence to the contrary, one plain use of a term is enough to classify a text as toxic.
_TERM_PRIOR = 8.0
# Assumed fraction of clean-labelled texts that are toxic. Stops the base score from falling indefinitely as labels grow.
_LABEL_FALSE_NEGATIVE_RATE = 0.002
# Assumed misspelling rate of a term, and the pseudocount for unseen benign fuzzy matches.
_MISSPELLING_RATE, _UNSEEN_LOOK_ALIKES = 0.05, 0.5
_STEPS, _STEP_SIZE = 400, 0.2

# A text's hits, its toxic label, and the number of texts with the same hits and label.
TrainingExample = tuple[list, bool, int]


def _extract_context_cues(
    tokenized: TokenizedTexts, word_idx: int, text_idx: int
) -> tuple[bool, bool, bool, bool]:
    """Return whether a word is quoted, follows a reporting word, is near a second-person word, and precedes a "!"."""
    text_start = int(tokenized.first[text_idx])
    text_end = int(tokenized.first[text_idx + 1])
    left_context = tokenized.spelled(max(text_start, word_idx - WINDOW_WORDS), word_idx)
    right_context = tokenized.spelled(
        word_idx + 1, min(text_end, word_idx + 1 + WINDOW_WORDS)
    )
    window, start, end = tokenized.surroundings(word_idx, text_idx, QUOTE_WINDOW_WORDS)
    return (
        any(
            quotation.start() < start < quotation.end()
            for quotation in _QUOTATION_RE.finditer(window)
        ),
        not REPORTING_WORDS.isdisjoint(left_context),
        not SECOND_PERSON_WORDS.isdisjoint(left_context + right_context),
        window.startswith("!", end),
    )


def find_lexicon_hits(
    texts: Sequence[str],
    automaton: LexiconAutomaton,
    benign_words: Collection[str] = (),
) -> list[list[tuple]]:
    """Return each text's distinct hits as tuples of count, word, term index, edit distance and context cues."""
    tokenized = TokenizedTexts(texts)
    hits = [Counter() for _ in texts]
    matched, term_idx, edits = automaton.match(tokenized)
    for word_idx, text_idx, *match in zip(
        matched.tolist(),
        tokenized.locate(matched)[0].tolist(),
        term_idx.tolist(),
        edits.tolist(),
    ):
        [word] = tokenized.spelled(word_idx, word_idx + 1)
        if word not in benign_words:
            hits[text_idx][
                (word, *match, *_extract_context_cues(tokenized, word_idx, text_idx))
            ] += 1
    return [sorted((n, *hit) for hit, n in hit_counts.items()) for hit_counts in hits]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _build_design_matrix(
    hits: Sequence[Sequence[tuple]], confidence: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return per-hit arrays of text index, term index, hit weight, and cue values in ``CUE_PRIORS`` order."""
    rows = [
        (text_idx, term_idx, edits, n, 1, *cues)
        for text_idx, text_hits in enumerate(hits)
        for n, _, term_idx, edits, *cues in text_hits
    ]
    matrix = np.array(rows, np.int64).reshape(-1, 4 + len(CUE_PRIORS))
    text_idx, term_idx, edits, n = matrix.T[:4]
    return (
        text_idx,
        term_idx,
        confidence[term_idx, edits] * (1 + np.log(n)),
        matrix[:, 4:].astype(float),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon, an allowlist of benign words that resemble its terms, and context cue weights.

    ``trust[term, edits]`` is the probability that a non-allowlisted word at that edit distance is meant as the term.
    """

    terms: tuple[str, ...]
    harmless: frozenset[str]
    trust: np.ndarray
    term_weights: np.ndarray
    cue_weights: np.ndarray
    bias: float

    def probabilities(self, hits: Sequence[Sequence[tuple]]) -> np.ndarray:
        """Return the probability that each text is toxic, given its hits."""
        text_idx, term_idx, hit_weights, cues = _build_design_matrix(hits, self.trust)
        contributions = (
            hit_weights
            * self.term_weights[term_idx]
            * _sigmoid(cues @ self.cue_weights)
        )
        return _sigmoid(self.bias + np.bincount(text_idx, contributions, len(hits)))


def _extract_stems(words: Iterable[str]) -> set[str]:
    return {
        word[:_STEM_CHARS] + STEM_WILDCARD for word in words if len(word) >= _STEM_CHARS
    }


def _count_document_frequencies(rows: pa.RecordBatch) -> dict:
    """Count the toxic and clean documents that contain each word and stem."""
    counts = {True: Counter(), False: Counter()}
    for toxic, text in zip(rows["toxic"].to_pylist(), rows["text"].to_pylist()):
        doc_words = set(WORD_RE.findall(text.casefold()))
        counts[toxic].update(doc_words | _extract_stems(doc_words))
    words = [
        word
        for word in counts[True].keys() | counts[False].keys()
        if len(word) <= _MAX_TERM_CHARS
    ]
    toxic, clean = (
        pa.array([counts[label][word] for word in words], pa.int64())
        for label in (True, False)
    )
    return {"word": pa.array(words, pa.string()), "toxic": toxic, "clean": clean}


def _select_candidate_terms(sample: DataFrame) -> list[str]:
    """Return the words and stems found mostly in toxic documents, ranked by log-likelihood ratio against the base rate."""
    base_rate = sample.agg(avg(col("toxic").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return []
    partial_counts = map_chunks(
        sample,
        _count_document_frequencies,
        "word string, toxic bigint, clean bigint",
        _COUNT_CHUNK_BYTES,
    )
    counts = partial_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic_rate = col("toxic") / (col("toxic") + col("clean"))
    clean_llr = coalesce(
        col("clean") * log((1 - toxic_rate) / (1 - base_rate)), lit(0.0)
    )
    scored = counts.withColumn(
        "evidence", col("toxic") * log(toxic_rate / base_rate) + clean_llr
    )
    candidates = scored.filter(
        (2 * toxic_rate > 1 + base_rate)
        & (col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    ranked = candidates.orderBy(
        desc("evidence"), col("word").endswith(STEM_WILDCARD), "word"
    )
    return [row.word for row in ranked.collect()]


def _collect_presence_examples(
    sample: DataFrame, terms: Sequence[str]
) -> list[TrainingExample]:
    """Like ``_collect_hit_examples``, but record only the indices of matched terms, to keep large term lists cheap."""
    automaton = LexiconAutomaton(terms, max_edits=0)

    def find_term_indices(texts: list[str]) -> pa.Array:
        tokenized = TokenizedTexts(texts)
        matched, term_idx, _ = automaton.match(tokenized)
        text_idx, term_idx = np.divmod(
            np.unique(tokenized.locate(matched)[0] * len(terms) + term_idx), len(terms)
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(text_idx, minlength=len(texts))),
            term_idx.astype(np.int32),
        )

    return sorted(
        sample.groupBy(
            make_text_udf(find_term_indices, "array<int>")(col("text")), "toxic"
        )
        .count()
        .collect()
    )


def _collect_hit_examples(
    sample: DataFrame, terms: Sequence[str], max_edits: int
) -> list[TrainingExample]:
    """Collect each distinct (hits, label) pair with its text count."""
    automaton = LexiconAutomaton(terms, max_edits)
    hits_udf = make_text_array_udf(
        lambda texts: find_lexicon_hits(texts, automaton), _HIT_SCHEMA
    )
    return sorted(sample.groupBy(hits_udf(col("text")), "toxic").count().collect())


def _find_benign_words(examples: Sequence[TrainingExample]) -> frozenset[str]:
    """Return the fuzzy-matched words found mostly in clean texts.

    Words seen only once remain hits, so the model can learn how to weight unseen fuzzy matches.
    """
    net_clean_counts = Counter()
    for hits, toxic, n_texts in examples:
        net_clean_counts.update(
            {hit.word: -n_texts if toxic else n_texts for hit in hits if hit.edits}
        )
    return frozenset(word for word, n_texts in net_clean_counts.items() if n_texts > 1)


def _estimate_match_confidence(
    examples: Sequence[TrainingExample], n_terms: int, max_edits: int
) -> np.ndarray:
    """Estimate confidence per term and edit distance from expected misspellings versus false matches in clean texts."""
    counts = {label: np.zeros((n_terms, max_edits + 1)) for label in (True, False)}
    for hits, toxic, n_texts in examples:
        for hit in hits:
            counts[toxic][hit.term, hit.edits] += n_texts
    toxic_counts = counts[True].sum(axis=1, keepdims=True)
    # A term absent from the labelled texts was supplied by the caller, so it defaults to high confidence.
    expected_misspellings = np.where(
        toxic_counts > 0, _MISSPELLING_RATE * toxic_counts, 2.0
    )
    confidence = expected_misspellings / (
        expected_misspellings + counts[False] + _UNSEEN_LOOK_ALIKES
    )
    confidence[:, 0] = 1
    return confidence


def _fit_weights(
    examples: Sequence[TrainingExample],
    design: tuple[np.ndarray, ...],
    n_terms: int,
    prior: float,
    sparsity: float = 0.0,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the term weights, cue weights and bias with Adam, regularizing term weights towards ``prior``."""
    text_idx, term_idx, hit_weights, cues = design
    labels, counts = (
        np.array([example[1:] for example in examples], float).reshape(-1, 2).T
    )
    labels = np.maximum(labels, _LABEL_FALSE_NEGATIVE_RATE)
    prior_means = np.concatenate(
        [np.full(n_terms, prior), list(CUE_PRIORS.values()), [-3.0]]
    )
    l2_strength = np.concatenate(
        [np.full(n_terms, 0.02), np.full(len(CUE_PRIORS), 1.0), [0.1]]
    )
    params = prior_means.copy()
    first_moment = 0.0
    second_moment = 0.0
    term_weights, cue_weights, bias = np.split(params, [n_terms, -1])
    for step in range(_STEPS):
        context_scores = _sigmoid(cues @ cue_weights)
        contributions = hit_weights * term_weights[term_idx] * context_scores
        errors = counts * (
            _sigmoid(bias + np.bincount(text_idx, contributions, len(examples)))
            - labels
        )
        term_grad = (
            np.bincount(
                term_idx, errors[text_idx] * hit_weights * context_scores, n_terms
            )
            + sparsity
        )
        cue_grad = (errors[text_idx] * contributions * (1 - context_scores)) @ cues
        gradient = np.concatenate(
            [term_grad, cue_grad, [errors.sum()]]
        ) + l2_strength * (params - prior_means)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        params -= (
            _STEP_SIZE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(term_weights, 0, out=term_weights)
    return term_weights, cue_weights, float(bias[0])


def _learn_lexicon(sample: DataFrame) -> set[str]:
    """Select candidate terms with a sparse fit on term presence, then add the candidates whose stem was selected."""
    candidates = _select_candidate_terms(sample)
    if not candidates:
        return set()
    examples = _collect_presence_examples(sample, candidates)
    text_idx, _ = expand_segments(np.array([len(hits) for hits, _, _ in examples]))
    term_idx = np.fromiter(
        chain.from_iterable(hits for hits, _, _ in examples), np.int64, len(text_idx)
    )
    plain_cues = np.tile(
        [float(cue == "plain") for cue in CUE_PRIORS], (len(text_idx), 1)
    )
    design = text_idx, term_idx, np.ones(len(text_idx)), plain_cues
    weights, _, _ = _fit_weights(
        examples, design, len(candidates), prior=0.0, sparsity=_SPARSITY
    )
    selected = {
        term for term, weight in zip(candidates, weights) if weight >= _MIN_TERM_WEIGHT
    }
    return selected | {term for term in candidates if _extract_stems([term]) & selected}


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_labelled: int = 100_000,
    max_edits: int = 2,
) -> ToxicityModel:
    """Fit a model on the full text of up to ``max_labelled`` documents, sampled by hash from ``labels``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Label rows with nulls are dropped, and conflicting labels resolve
    to 1. If an ID has several texts, the first in sort order is used. Identical texts are deduplicated across IDs.

    Every word and stem with enough evidence is a candidate. A sparse fit drops those that merely co-occur with toxic
    terms, such as the other words in a document with many near-duplicates. The rest, plus ``known_terms``, form the
    lexicon. Without labels, the lexicon contains only ``known_terms``.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_labelled
    )
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduped = (
        first_per_group(labelled, ["doc_id"], ["text"])
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    with materialized(deduped) as sample:
        terms = tuple(
            sorted(_learn_lexicon(sample) | {term.casefold() for term in known_terms})
        )
        examples = _collect_hit_examples(sample, terms, max_edits)
    benign_words = _find_benign_words(examples)
    examples = [
        ([hit for hit in hits if hit.word not in benign_words], *rest)
        for hits, *rest in examples
    ]
    confidence = _estimate_match_confidence(examples, len(terms), max_edits)
    design = _build_design_matrix([hits for hits, _, _ in examples], confidence)
    return ToxicityModel(
        terms,
        benign_words,
        confidence,
        *_fit_weights(examples, design, len(terms), _TERM_PRIOR),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite a ``score`` column with the probability that the full text is toxic.

    Texts without hits, including null and empty ones, get the model's low base score. Each row is scored
    independently from its text alone, so no shuffle is needed.
    """
    automaton = LexiconAutomaton(model.terms, max_edits=model.trust.shape[1] - 1)

    def score_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            model.probabilities(find_lexicon_hits(texts, automaton, model.harmless))
        )

    return docs.withColumn("score", make_text_udf(score_batch, "double")(col("text")))
