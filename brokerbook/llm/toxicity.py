"""Toxicity scoring based on fuzzy lexicon matches and their context.

Each occurrence of a term, exact or misspelled, is independent evidence that the text is abusive. It contributes the
term's strength, which is discounted for each edit, reduced if the context window indicates quoted or reported speech,
and increased if it addresses someone. The lexicon is built from word counts over all labelled documents; the term
strengths and context weights are then fitted jointly. Scoring takes one pass with no shuffle.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    try_divide,
)

from brokerbook.llm.arrays import (
    GOLDEN_GAMMA,
    from_list_array,
    mix64,
    owners,
    sorted_distinct,
    to_list_array,
    to_numpy,
)
from brokerbook.llm.batches import (
    Columns,
    iter_batch_chunks,
    apply_arrow_udf,
    map_partitions,
    expand_struct,
)
from brokerbook.llm.documents import bloom_join
from brokerbook.llm.fuzzy_lexicon import FuzzyLexicon, Match
from brokerbook.llm.learning import (
    get_consistent_labels,
    sample_labels,
    fit_map_weights,
)
from brokerbook.llm.words import Words, make_translation_table
from brokerbook.operators.keyed import broadcast_if_small, first_per_key
from brokerbook.sources.scratch import work_area

# Words that report or discuss a term, and words that address the reader, in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    """called calling insult quote quoted reported said says slur term word wrote
    begriff nannte sagte schrieb wort zitat
    citation dit écrit insulte mot terme
    cita dijo escribió insulto llamó palabra término""".split()
)
ADDRESSING_WORDS = frozenset(
    "you your yourself bist dich dir euch toi tu vous eres tú usted vosotros".split()
)
# Prior weight of each context feature, added to the log strength of a match.
WINDOW_PRIOR = {"quoted": -2.0, "reported": -1.2, "addressed": 0.6}
CONTEXT_WINDOW_BYTES = 120
CONTEXT_WINDOW_WORDS = 4

# Digits and symbols used as substitutes for letters.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
EDIT_DISCOUNT = 0.85
# One occurrence of a seed term classifies a text as toxic; a learned term does so only if fitting raises its strength.
SEED_STRENGTH = 1.5
LEARNED_STRENGTH = 0.6
MIN_STRENGTH = 0.15
# Pseudo-count of clean occurrences per term. Offsets the bias of selecting terms that are absent from clean documents.
CLEAN_COUNT_SMOOTHING = 0.3
# A stem such as "idiot*" matches all words with that prefix, and is learned from at least MIN_STEM_WORDS of them.
STEM_LENGTHS = (8, 7, 6, 5, 4)
MIN_STEM_WORDS = 3
# Priors for unambiguous and ambiguous terms, as (fraction of all words, probability of indicating abuse).
TERM_PRIORS = ((0.001, 0.9), (0.00001, 0.4))
MIN_TERM_PROBABILITY = 0.02

_TRANSLATION_TABLE = make_translation_table("\"'(),-./:;<=>?[\\]^_`{|}~")
# Non-ASCII spaces, dashes, quotation marks and other punctuation, keyed by UTF-8 byte length.
_MULTIBYTE_SEPARATORS = {
    2: "\u00a0¡«·»¿،؛؟",
    3: "".join(
        map(
            chr,
            [*range(0x2000, 0x200B), *range(0x2010, 0x202A), *range(0x202F, 0x2060)],
        )
    )
    + "\u3000、。〈〉《》「」『』【】！（），．：；？",
}
# Symbols that can either replace a letter or separate two words.
_JOINERS = re.compile(r"[!#$%&*+@]+")
_WORD_CORE = re.compile(r"\w(?:.*\w)?")
_REPEATED_CHARS = re.compile(r"(.)\1{2,}")
# Soft hyphens and zero-width characters.
_INVISIBLE_CHARS = re.compile(r"[\u00ad\u200b-\u200d]")
_OPENING_QUOTE = re.compile(
    r"""(?:(?<![^\s(:])["'](?=\w|$)|[“„«‘])(?:[^"'“”„«»‘’\n]|(?<=\w)['’](?=\w))*\Z"""
)
_CLOSING_QUOTE = re.compile(r"""[^"“”„«»\n]*?(?:(?<!\s)["'’“](?!\w)|[”»])""")
_LETTERS = re.compile(r"\w+")
_CHUNK_BYTES = 1 << 22
_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_BYTES = 64


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon. Matches whose strengths sum to ``s`` give a score of ``1 - exp(-s)``.

    ``ordinary`` maps benign words that fuzzy-match a term to that term. They are not treated as misspellings, and
    the more of them a term has, the lower the weight of its other fuzzy matches. ``exact`` terms allow no edits.
    """

    strengths: dict[str, float]
    exact: frozenset[str] = frozenset()
    ordinary: dict[str, str] = field(default_factory=dict)
    window_weights: tuple[float, ...] = tuple(WINDOW_PRIOR.values())
    background: float = 0.02

    def finder(self) -> Callable[[str], Match | None]:
        """Return a function that maps a word to a term by exact match, then longest stem, then fuzzy match.

        Terms of at least four letters allow one edit, and those of at least eight allow two. A stem match counts as
        one edit.
        """
        full_terms = [term for term in self.strengths if not term.endswith("*")]
        lexicon = FuzzyLexicon(
            {
                term: 0 if term in self.exact else min(len(term) // 4, 2)
                for term in full_terms
            }
        )
        stem_prefixes = {
            term[: STEM_LENGTHS[-1]] for term in self.strengths if term.endswith("*")
        }

        def find_term(word: str) -> Match | None:
            if word[: STEM_LENGTHS[-1]] in stem_prefixes and word not in self.strengths:
                for stem in _stems(word):
                    if stem in self.strengths:
                        return Match(1, stem)
            return lexicon.nearest(word)

        return find_term


class Matches(NamedTuple):
    """The lexicon matches for a batch of texts. Those of text ``i`` span ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    terms: np.ndarray
    trust: np.ndarray
    signs: np.ndarray

    def strengths(
        self, term_strengths: np.ndarray, window_weights: np.ndarray
    ) -> np.ndarray:
        """Return the strength of each match, adjusted for match confidence and context features."""
        return (
            term_strengths[self.terms]
            * self.trust
            * np.exp((self.signs * window_weights).sum(axis=1))
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-match values by text."""
        return np.bincount(owners(self.bounds), values, len(self.bounds) - 1)


class Matcher:
    """Finds a model's terms in texts. Each task lazily builds its own cached word lookup."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._read = None

    def __call__(self, texts: pa.Array) -> Matches:
        self._read = self._read or self._reader()
        words = Words(texts, _normalize_bytes)
        codes, unique_words = _factorize_words(words)
        word_matches = [self._read(raw_word) for raw_word in unique_words]
        matched_idx = np.flatnonzero(np.fromiter(map(bool, word_matches), bool)[codes])
        terms, confidence = (
            np.array([word_matches[code] for code in codes[matched_idx]])
            .reshape(-1, 2)
            .T
        )
        features = np.array(
            [_extract_context_features(words, word_idx) for word_idx in matched_idx],
            float,
        ).reshape(-1, len(WINDOW_PRIOR))
        # Down-weight repeats: one word used n times in a text is weaker evidence than n distinct words.
        word_text_codes, _ = pd.factorize(
            codes[matched_idx] * len(texts) + words.owners[matched_idx]
        )
        confidence = confidence / np.sqrt(np.bincount(word_text_codes)[word_text_codes])
        return Matches(
            np.searchsorted(matched_idx, words.bounds),
            terms.astype(int),
            confidence,
            features,
        )

    def _reader(self):
        find_term = self._model.finder()
        benign_words = self._model.ordinary
        strengths = list(self._model.strengths.values())
        term_ids = {term: term_id for term_id, term in enumerate(self._model.strengths)}
        neighbour_counts = np.bincount(
            [term_ids[term] for term in benign_words.values()], minlength=len(term_ids)
        )

        def match_word(word: str) -> tuple[int, float] | None:
            if word in benign_words or not (match := find_term(word)):
                return None
            term_id = term_ids[match.term]
            return term_id, (
                EDIT_DISCOUNT**match.edits / (1 + neighbour_counts[term_id]) ** 2
                if match.edits
                else 1.0
            )

        def match_word_or_parts(raw_word: bytes) -> tuple[int, float] | None:
            word = raw_word.decode()
            if (full_match := match_word(normalize_word(word))) or word.isalpha():
                return full_match
            part_matches = filter(
                None,
                (match_word(normalize_word(part)) for part in _JOINERS.split(word)),
            )
            return max(
                part_matches,
                key=lambda match: strengths[match[0]] * match[1],
                default=None,
            )

        return _memoize(match_word_or_parts)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5), the matched ``terms`` and ``n_quoted``.

    Results depend only on the full ``text``, so duplicate rows get identical results. Texts without a match, including
    null and empty ones, get the model's small background score. There is no limit on word length. A word containing
    symbols, such as ``n!twit`` or ``nitwit!go``, is matched as a whole first, falling back to its strongest part.
    """
    matcher = Matcher(model)
    terms = pa.array(list(model.strengths), pa.string())
    term_strengths = np.array(list(model.strengths.values()))
    window_weights = np.array(model.window_weights)

    def score_batch(texts: pa.Array) -> list:
        matches = matcher(texts)
        scores = -np.expm1(
            -model.background
            - matches.per_text(matches.strengths(term_strengths, window_weights))
        )
        n_quoted = matches.per_text(matches.signs[:, 0]).astype(int)
        return [
            scores,
            (scores >= 0.5).astype(int),
            to_list_array(terms.take(matches.terms), matches.bounds),
            n_quoted,
        ]

    schema = "score double, predicted int, terms array<string>, n_quoted long"
    return expand_struct(
        documents, apply_arrow_udf(score_batch, schema, "text", limit=_CHUNK_BYTES)
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    seed_terms: Collection[str] = (),
    max_terms: int = 100_000,
    max_ordinary_words: int = 2_000_000,
    max_documents: int = 20_000,
    max_matches: int = 500,
) -> ToxicityModel:
    """Train a model from ``labels``, which has the columns ``doc_id`` and ``toxic`` (1 or 0).

    Words are counted across all labelled documents. The model contains the ``seed_terms``, every predictive word and
    all their benign neighbours. It is serialized with each task, so exceeding ``max_terms`` or ``max_ordinary_words``
    raises an error rather than truncating. Weights are fitted on a sample of at most ``max_documents``, excluding
    those with more than ``max_matches`` matches. Unless both classes are present, the model has only the seed terms.
    """
    texts_df = documents.select("doc_id", "text")
    seeds = {
        normalize_word(term): SEED_STRENGTH
        for term in seed_terms
        if normalize_word(term)
    }
    with work_area(documents.sparkSession) as checkpoint:
        valid_labels_df = checkpoint(get_consistent_labels(labels, "toxic"))
        word_stats_df = checkpoint(
            compute_word_statistics(
                bloom_join(texts_df, broadcast_if_small(valid_labels_df), ["doc_id"])
            )
        )
        n_toxic, n_clean = word_stats_df.agg(F.sum("toxic"), F.sum("clean")).first()
        if not n_toxic or not n_clean:
            return ToxicityModel(seeds)
        term_probs = _select_candidate_terms(
            word_stats_df, n_toxic / (n_toxic + n_clean), max_terms
        )
        exact_terms = frozenset(
            term
            for term, prob in term_probs.items()
            if prob < 0.5 and term not in seeds
        )
        model = ToxicityModel(
            {term: LEARNED_STRENGTH * prob for term, prob in term_probs.items()}
            | seeds,
            exact_terms,
        )
        model = replace(
            model,
            ordinary=_find_benign_neighbours(word_stats_df, model, max_ordinary_words),
        )
        sample_df = texts_df.join(
            broadcast(sample_labels(texts_df, valid_labels_df, max_documents)), "doc_id"
        )
        return _fit_weights(
            model, *_collect_sample_matches(sample_df, model, max_matches)
        )


def compute_word_statistics(labelled_df: DataFrame) -> DataFrame:
    """Return the ``toxic`` and ``clean`` document counts and the number of contexts for each ``word``.

    ``settings`` approximates the distinct contexts (previous and next word) in toxic documents, capped at 64.
    Duplicate documents add no new contexts, so they cannot make their words look abusive.
    """

    def count_words(batches: Iterator[Columns]) -> Iterator[list]:
        normalize = _memoize(lambda raw_word: normalize_word(raw_word.decode()))
        for texts, labels in iter_batch_chunks(batches, _CHUNK_BYTES):
            words, is_toxic = Words(texts, _normalize_bytes), labels.to_numpy() == 1
            codes, unique_words = _factorize_words(words)
            code_to_vocab_id, vocab = pd.factorize(
                np.array([normalize(raw_word) for raw_word in unique_words], object)
            )
            vocab_ids = code_to_vocab_id[codes]
            pair_vocab_ids, pair_text_idx = np.divmod(
                sorted_distinct(vocab_ids * len(texts) + words.owners), len(texts)
            )
            toxic_word_idx = np.flatnonzero(is_toxic[words.owners])
            toxic_text_idx = words.owners[toxic_word_idx]
            prev_hashes = words.hashes[
                np.maximum(toxic_word_idx - 1, words.bounds[toxic_text_idx])
            ]
            next_hashes = words.hashes[
                np.minimum(toxic_word_idx + 1, words.bounds[toxic_text_idx + 1] - 1)
            ]
            context_bits = np.zeros(len(vocab), np.uint64)
            np.bitwise_or.at(
                context_bits,
                vocab_ids[toxic_word_idx],
                np.uint64(1) << (mix64(prev_hashes * GOLDEN_GAMMA + next_hashes) >> 58),
            )
            doc_counts = [
                np.bincount(
                    pair_vocab_ids[is_toxic[pair_text_idx] == label],
                    minlength=len(vocab),
                )
                for label in (True, False)
            ]
            yield [vocab, *doc_counts, context_bits.view(np.int64)]

    partial_counts_df = map_partitions(
        labelled_df.select("text", "label"),
        count_words,
        "word string, toxic long, clean long, bits long",
    )
    n_contexts = bit_count(bit_or("bits")).alias("settings")
    counts_df = partial_counts_df.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), n_contexts
    )
    return counts_df.where("word != ''")


def normalize_word(word: str) -> str:
    """Lowercase a word, strip outer punctuation, decode leetspeak and cap repeats at two. Return '' for a non-word."""
    if not word.isascii():
        word = unicodedata.normalize("NFKC", _INVISIBLE_CHARS.sub("", word))
    if not word.isalpha():
        core = _WORD_CORE.search(word)
        word = (
            core[0].translate(LEETSPEAK_TABLE) if core and not core[0].isdigit() else ""
        )
    word = word.lower()
    if _REPEATED_CHARS.search(word):
        word = _REPEATED_CHARS.sub(r"\1\1", word)
    return word


def _normalize_bytes(raw: bytes) -> bytes:
    """Lowercase A-Z and replace separators with spaces, preserving the byte length."""
    for size, characters in _MULTIBYTE_SEPARATORS.items():
        for lead_byte, encoded in groupby(
            sorted(map(str.encode, characters)), key=lambda code: code[:1]
        ):
            raw = re.sub(
                lead_byte + b"(?:" + b"|".join(code[1:] for code in encoded) + b")",
                b" " * size,
                raw,
            )
    return raw.translate(_TRANSLATION_TABLE)


def _memoize[T](func: Callable[[bytes], T]) -> Callable[[bytes], T]:
    """Wrap ``func`` in a bounded LRU cache that long words bypass."""
    cached = lru_cache(_MAX_CACHED_WORDS)(func)
    return lambda raw_word: (
        cached(raw_word) if len(raw_word) <= _MAX_CACHED_WORD_BYTES else func(raw_word)
    )


def _factorize_words(words: Words) -> tuple[np.ndarray, list[bytes]]:
    """Return an integer code for each word and the unique words that the codes index."""
    codes, hashes = pd.factorize(words.hashes)
    representative_idx = np.empty(len(hashes), int)
    representative_idx[codes] = np.arange(len(codes))
    spans = zip(
        words.starts[representative_idx].tolist(),
        words.ends[representative_idx].tolist(),
    )
    return codes, [words.raw[start:end] for start, end in spans]


def _extract_context_features(words: Words, word_idx: int) -> tuple[bool, bool, bool]:
    text_idx = words.owners[word_idx]
    start = words.starts[word_idx]
    end = words.ends[word_idx]
    word = words.original[start:end].decode()
    core = _WORD_CORE.search(word)
    prefix, suffix = (word[: core.start()], word[core.end() :]) if core else ("", "")
    before = (
        words.original[
            max(start - CONTEXT_WINDOW_BYTES, words.offsets[text_idx]) : start
        ].decode(errors="ignore")
        + prefix
    )
    after = suffix + words.original[
        end : min(end + CONTEXT_WINDOW_BYTES, words.offsets[text_idx + 1])
    ].decode(errors="ignore")
    context_words = {
        *_LETTERS.findall(before.lower())[-CONTEXT_WINDOW_WORDS:],
        *_LETTERS.findall(after.lower())[:CONTEXT_WINDOW_WORDS],
    }
    is_quoted = bool(_CLOSING_QUOTE.match(after) and _OPENING_QUOTE.search(before))
    return (
        is_quoted,
        bool(context_words & REPORTING_WORDS),
        bool(context_words & ADDRESSING_WORDS) and not is_quoted,
    )


def _stems(word: str) -> list[str]:
    return [f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)]


def _select_candidate_terms(
    word_stats_df: DataFrame, toxic_rate: float, limit: int
) -> dict[str, float]:
    """Return the words and stems whose counts suggest an abusive term, with the posterior probability of each."""
    words_df = word_stats_df.select(
        "word", "toxic", "clean", least("toxic", "settings").alias("support")
    )
    exploded_df = words_df.withColumn("length", explode(lit(list(STEM_LENGTHS)))).where(
        "length <= length(word)"
    )
    aggs = [F.sum(name).alias(name) for name in ("toxic", "clean", "support")]
    stems_df = exploded_df.groupBy(expr("left(word, length) || '*' AS word")).agg(
        *aggs, expr("count_if(toxic > 0) AS words")
    )
    candidates_df = words_df.unionByName(
        stems_df.where(col("words") >= MIN_STEM_WORDS).drop("words")
    )

    def compute_log_odds(prior_prob: float, abuse_prob: float) -> Column:
        log_likelihood_ratio = col("toxic") * math.log(
            1 - abuse_prob + abuse_prob / toxic_rate
        ) + col("clean") * math.log(1 - abuse_prob)
        return math.log(prior_prob) + log_likelihood_ratio * try_divide(
            "support", "toxic"
        )

    log_odds = greatest(*(compute_log_odds(*prior) for prior in TERM_PRIORS))
    scored_df = candidates_df.select("word", (1 / (1 + exp(-log_odds))).alias("sure"))
    term_probs = _collect_with_limit(
        scored_df.where(col("sure") >= MIN_TERM_PROBABILITY), limit, "max_terms"
    )
    return {
        term: max([prob, *(term_probs.get(stem, 0) for stem in _stems(term))])
        for term, prob in term_probs.items()
    }


def _find_benign_neighbours(
    word_stats_df: DataFrame, model: ToxicityModel, limit: int
) -> dict[str, str]:
    def find_nearest_terms(batches: Iterator[Columns]) -> Iterator[list]:
        find_term = model.finder()
        for (words,) in batches:
            yield [
                words,
                [match and match.term for match in map(find_term, to_numpy(words))],
            ]

    benign_df = word_stats_df.where("clean >= toxic").select("word")
    neighbours_df = map_partitions(
        benign_df, find_nearest_terms, "word string, term string"
    ).where("term != word")
    return _collect_with_limit(neighbours_df, limit, "max_ordinary_words")


def _collect_with_limit(df: DataFrame, limit: int, param_name: str) -> dict:
    """Collect word-value rows into a dict, raising if there are more than ``limit``. Fetches at most one extra row."""
    rows = df.orderBy(*df.columns).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"the model needs more than {limit} words; raise {param_name}")
    return dict(rows)


def _collect_sample_matches(
    sample_df: DataFrame, model: ToxicityModel, max_matches: int
) -> tuple[Matches, np.ndarray]:
    matcher = Matcher(model)
    match_cols = ["terms", "trust", "signs"]

    def extract_matches(texts: pa.Array) -> list:
        bounds, terms, confidence, features = matcher(texts)
        return [
            to_list_array(terms, bounds),
            to_list_array(confidence, bounds),
            to_list_array(features.ravel(), bounds * len(WINDOW_PRIOR)),
        ]

    schema = "terms array<int>, trust array<double>, signs array<float>"
    matches_df = expand_struct(
        sample_df, apply_arrow_udf(extract_matches, schema, "text", limit=_CHUNK_BYTES)
    )
    filtered_df = matches_df.where(F.size("terms") <= max_matches)
    table = (
        first_per_key(filtered_df, ["doc_id"], match_cols, ["label", *match_cols])
        .toArrow()
        .sort_by("doc_id")
    )
    (terms, bounds), (confidence, _), (features, _) = (
        from_list_array(table[name].combine_chunks()) for name in match_cols
    )
    return (
        Matches(bounds, terms, confidence, features.reshape(-1, len(WINDOW_PRIOR))),
        table["label"].to_numpy() == 1,
    )


def _fit_weights(
    model: ToxicityModel, matches: Matches, is_toxic: np.ndarray
) -> ToxicityModel:
    """Jointly fit the context window weights and, in log space, the term strengths and background rate."""
    n_terms = len(model.strengths)
    text_idx = owners(matches.bounds)

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        weights = np.clip(weights, -30, 30)
        strengths = matches.strengths(np.exp(weights[:n_terms]), weights[n_terms:-1])
        total_strength = np.exp(weights[-1]) + matches.per_text(strengths)
        scores = -np.expm1(-total_strength)
        text_grads = np.where(is_toxic, 1 - 1 / scores, 1)
        match_grads = text_grads[text_idx] * strengths
        smoothing_penalty = CLEAN_COUNT_SMOOTHING * np.exp(weights[:n_terms])
        term_grads = (
            np.bincount(matches.terms, match_grads, n_terms) + smoothing_penalty
        )
        gradient = np.concatenate(
            [
                term_grads,
                match_grads @ matches.signs,
                [np.exp(weights[-1]) * text_grads.sum()],
            ]
        )
        return (
            np.where(is_toxic, -np.log(scores), total_strength).sum()
            + smoothing_penalty.sum(),
            gradient,
        )

    prior = np.array(
        [
            *np.log(list(model.strengths.values())),
            *model.window_weights,
            math.log(model.background),
        ]
    )
    fitted = fit_map_weights(
        compute_loss_and_gradient,
        prior,
        np.array([1.0] * n_terms + [0.5] * len(WINDOW_PRIOR) + [1.0]),
    )
    # Prune weak terms, since hundreds of them would add up and inflate the score of a long text.
    strengths = zip(model.strengths, np.exp(fitted[:n_terms]).tolist())
    strong_terms = {
        term: strength for term, strength in strengths if strength >= MIN_STRENGTH
    }
    return replace(
        model,
        strengths=strong_terms,
        ordinary={
            word: term for word, term in model.ordinary.items() if term in strong_terms
        },
        window_weights=tuple(fitted[n_terms:-1].tolist()),
        background=math.exp(fitted[-1]),
    )
