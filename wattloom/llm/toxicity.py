"""Score documents for toxicity with a lexicon that fuzzy-matches misspellings and distinguishes quotation from use.

The lexicon starts from seed terms and is extended with abusive words and stems learned from labelled documents, in
any language. The labels also determine which fuzzy matches are false positives, and the weight of each match type.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, length, make_valid_utf8

from wattloom.llm.abuse_terms import (
    ContextConfig,
    TermMatches,
    match_terms,
    tokenize_and_normalize,
)
from wattloom.llm.arrays import (
    to_struct_array,
    is_run_start,
    distinct_pairs,
    flatten_lists,
    group_by_segment,
    segment_ids,
)
from wattloom.llm.batches import make_broadcast_udf, make_kernel_udf, split_text_batches
from wattloom.llm.lexicon import STEM_MARK, Lexicon
from wattloom.llm.scratch import ScratchDir
from wattloom.llm.tables import as_text_column, with_struct_fields
from wattloom.llm.training import bounded_sample, fit_logistic, labelled_texts, sigmoid

# Common English insults and obscenities.
SEED_TERMS = tuple(
    "asshole bastard bitch bullshit cretin dickhead dumbass fuck fuck* idiot imbecile jackass loser moron "
    "motherfucker pathetic scum scumbag shithead slut stupid wanker whore worthless".split()
)
# Logistic regression coefficients used when there are no labels: the intercept, then the weights of the log-scaled
# features: exact matches, misspelled matches, matches aimed at the reader, terms that are only mentioned, ambiguous
# stems that also prefix harmless words, and text length in hundreds of words.
PRIOR_WEIGHTS = (-3.0, 4.0, 3.5, 2.0, 0.5, 3.0, -0.3)

STEM_LENGTHS = range(4, 9)

_MIN_TERM_COUNT = 4
_MIN_PRECISION = 0.75
_WORDS_TO_EXPLAIN = 3
_EXCERPT_WORDS = 8
_CHUNK_BYTES = 4 * 2**20


@dataclass
class ToxicityModel:
    """A lexicon-based toxicity classifier.

    `terms` maps each term to its reliability from 0 to 1, and `innocent` lists harmless words that resemble a term.
    """

    terms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, 1.0)
    )
    innocent: Sequence[str] = ()
    weights: Sequence[float] = PRIOR_WEIGHTS
    context: ContextConfig = ContextConfig()

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `score`, the probability that the text is toxic, and `terms`, the distinct lexicon terms matched.

        Each row is scored only on its own full text, so identical texts get the same score. Null is treated as empty.
        """
        return with_struct_fields(docs, self._assessed(text_col))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.3, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below `threshold`, without adding columns."""
        return docs.where(self._assessed(text_col)["score"] < threshold)

    def _assessed(self, text_col: str) -> Column:
        score_udf = make_broadcast_udf(
            self._assess, "score double, terms array<string>", _CHUNK_BYTES
        )
        return score_udf(make_valid_utf8(as_text_column(text_col)))

    @cached_property
    def _lexicon(self) -> Lexicon:
        return Lexicon(list(self.terms), self.innocent)

    @cached_property
    def _crowding(self) -> np.ndarray:
        """One plus the number of known fuzzy false positives per term, used to down-weight its fuzzy matches."""
        terms, edits = match_terms(
            Lexicon(list(self.terms)), pa.array(self.innocent, pa.string())
        )
        return 1 + np.bincount(terms[edits > 0], minlength=len(self.terms))

    @cached_property
    def _is_broad(self) -> np.ndarray:
        """Mask of the stems that also occur in non-toxic texts. A single match on one is weak evidence."""
        return np.array(
            [
                term.endswith(STEM_MARK) and reliability < 1
                for term, reliability in self.terms.items()
            ],
            bool,
        )

    def _features(self, matches: TermMatches) -> np.ndarray:
        is_fuzzy = matches.edits > 0
        is_broad = self._is_broad[matches.term]
        weight = np.array(list(self.terms.values()))[matches.term] / np.where(
            is_fuzzy, self._crowding[matches.term], 1
        )
        usage = weight * (1 - matches.mention)
        is_exact = ~is_fuzzy & ~is_broad
        signals = (
            usage * is_exact,
            usage * is_fuzzy,
            usage * matches.address,
            weight * matches.mention,
            usage * is_broad,
        )
        totals = [
            np.bincount(matches.owner, signal, len(matches.words.counts))
            for signal in signals
        ]
        return np.log1p(np.column_stack([*totals, matches.words.counts / 100]))

    def _feature_lists(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            list(self._features(TermMatches.of(self._lexicon, texts, self.context)))
        )

    def _variants(self, texts: pa.Array) -> pa.Array:
        """Generate augmented training examples from the excerpt around each toxic text's most confident match.

        The original and misspelled excerpts are labelled toxic; the quoted one and the one without terms are not.
        """
        matches = TermMatches.of(self._lexicon, texts, self.context)
        variants = [[] for _ in texts]
        confidence = (
            (~self._is_broad * list(self.terms.values()))[matches.term]
            * (matches.edits == 0)
            * (matches.mention == 0)
        )
        order = np.argsort(confidence, kind="stable")[
            np.count_nonzero(confidence == 0) :
        ]
        words = matches.words
        is_match = np.isin(np.arange(len(words.codes)), matches.at)
        for row, match_pos in dict(
            zip(matches.owner[order], matches.at[order].tolist())
        ).items():
            window = np.arange(
                *np.clip(
                    [match_pos - _EXCERPT_WORDS, match_pos + _EXCERPT_WORDS],
                    *words.offsets[row : row + 2],
                )
            )
            excerpt = [
                word.decode().strip('"')
                for word in words.vocabulary.take(words.codes[window]).to_pylist()
            ]
            misspelled = (
                word + word[-1:] * (pos == match_pos)
                for pos, word in zip(window.tolist(), excerpt)
            )
            examples = (
                (excerpt, 1),
                (misspelled, 1),
                (['"', *excerpt, '"'], 0),
                (compress(excerpt, ~is_match[window]), 0),
            )
            variants[row] = [(" ".join(tokens), label) for tokens, label in examples]
        return pa.array(
            variants, pa.list_(pa.struct({"text": pa.string(), "label": pa.int32()}))
        )

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        matches = TermMatches.of(self._lexicon, texts, self.context)
        text_ids, term_ids = distinct_pairs(matches.owner, matches.term)
        matched_terms = group_by_segment(
            text_ids, len(texts), pa.array(list(self.terms), pa.string()).take(term_ids)
        )
        return to_struct_array(
            score=sigmoid(self.weights[0] + self._features(matches) @ self.weights[1:]),
            terms=matched_terms,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    seed_terms: Sequence[str] = SEED_TERMS,
    max_fit_rows: int = 15_000,
    max_fit_bytes: int = 48 * 2**20,
    context: ContextConfig = ContextConfig(),
) -> ToxicityModel:
    """Fit a model on the labelled documents, with labels resolved by `labelled_texts`.

    Training uses a sample capped at `max_fit_rows` texts and `max_fit_bytes`. This is the only limit on model size:
    any word or stem in the sample can become a term or a known false positive. Labelled texts rarely misspell or quote
    their terms, so the weights are also fitted on misspelled and quoted excerpts generated from the toxic ones. With
    no labels, the model falls back to the seed terms and prior weights.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        texts = labelled_texts(docs, labels, label_col, id_col, text_col)
        texts = scratch.store(texts.withColumn("text", make_valid_utf8("text")))
        sample = scratch.store(bounded_sample(texts, max_fit_rows, max_fit_bytes))
        counts = sample.mapInArrow(
            _count_terms, "term string, n_toxic long, n_uses long"
        ).groupBy("term")
        counts = counts.agg(
            F.sum("n_toxic").alias("n_toxic"), F.sum("n_uses").alias("n_uses")
        )
        counts = scratch.store(counts.where("n_uses > 1"))

        terms = [*seed_terms, *_select_terms(counts, sample, list(seed_terms))]
        precision = counts.where(col("term").isin(terms)).selectExpr(
            "term", "(n_toxic + 2) / (n_uses + 2)"
        )
        reliability = dict.fromkeys(terms, 1.0) | dict(precision.collect())
        model = ToxicityModel(
            reliability, _find_false_positive_words(counts, terms), context=context
        )

        variants = make_broadcast_udf(
            model._variants, "array<struct<text: string, label: int>>"
        )("text")
        # Materialise the excerpts: two UDFs in one task would double the Python workers and executor memory usage.
        excerpts = scratch.store(
            sample.where("label = 1")
            .select(variants.alias("all"))
            .select(inline("all"))
        )
        examples = sample.unionByName(excerpts)
        table = examples.select(
            "label", make_broadcast_udf(model._feature_lists, "array<double>")("text")
        ).toArrow()
    features = (
        table[1]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(PRIOR_WEIGHTS) - 1)
    )
    return replace(
        model,
        weights=fit_logistic(features, table["label"].to_numpy(), PRIOR_WEIGHTS)
        .round(4)
        .tolist(),
    )


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return the distinct (text, word) pairs and each word's term forms: the full word and a stem of each length."""
    words, normalised = tokenize_and_normalize(texts)
    normalised = pc.if_else(
        pc.utf8_is_alpha(pc.utf8_slice_codeunits(normalised, 0, 1)), normalised, None
    )
    lengths = pc.utf8_length(normalised)
    stems = (
        pc.if_else(
            pc.greater(lengths, n), pc.utf8_slice_codeunits(normalised, 0, n), None
        )
        for n in STEM_LENGTHS
    )
    forms = [
        normalised,
        *(pc.binary_join_element_wise(stem, STEM_MARK, "") for stem in stems),
    ]
    return *distinct_pairs(words.owner, words.codes), forms


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each candidate term's occurrences in toxic texts and overall. Each distinct word counts once per text."""
    for chunk in split_text_batches(batches, _CHUNK_BYTES):
        text_ids, word_ids, forms = _distinct_words(chunk["text"])
        is_toxic = chunk["label"].to_numpy()[text_ids] == 1
        n_toxic, n_uses = (
            np.bincount(ids, minlength=len(forms[0]))
            for ids in (word_ids[is_toxic], word_ids)
        )
        counts = pa.concat_tables(
            pa.table({"term": form, "n_toxic": n_toxic, "n_uses": n_uses})
            for form in forms
        )
        totals = (
            counts.drop_null()
            .group_by("term", use_threads=False)
            .aggregate([("n_toxic", "sum"), ("n_uses", "sum")])
        )
        yield from totals.rename_columns(counts.column_names).to_batches()


def _select_terms(
    counts: DataFrame, sample: DataFrame, seed_terms: list[str]
) -> list[str]:
    """Greedily select the high-precision terms needed to cover the toxic texts.

    This skips harmless words that only happen to occur in one toxic text and its near-duplicates.
    """
    eligible = counts.where(
        f"n_toxic >= greatest({_MIN_TERM_COUNT}, {_MIN_PRECISION} * n_uses)"
    )
    # Break ties in favour of the most specific term: a whole word first, then the longest stem.
    sort_keys = (
        desc("n_toxic"),
        "n_uses",
        col("term").endswith(STEM_MARK),
        desc(length("term")),
        "term",
    )
    eligible = eligible.where(~col("term").isin(seed_terms)).orderBy(*sort_keys)
    candidates = seed_terms + eligible.toArrow()["term"].to_pylist()

    match_udf = make_broadcast_udf(
        partial(_matches, pa.array(candidates, pa.string())), "array<long>"
    )
    table = sample.select("label", match_udf("text")).toArrow()
    offsets, packed = flatten_lists(table[1].combine_chunks())
    labels = table["label"].to_numpy()
    packed = packed.to_numpy()
    selected_ids = _greedy_set_cover(
        segment_ids(offsets), packed >> 32, packed & 0xFFFFFFFF, labels, len(seed_terms)
    )
    return [candidates[term_id] for term_id in selected_ids]


def _matches(candidates: pa.Array, texts: pa.Array) -> pa.Array:
    """Return each text's sorted matches, packed as candidate index (upper 32 bits) and word id (lower 32 bits)."""
    text_ids, word_ids, forms = _distinct_words(texts)
    term_ids = np.stack(
        [
            pc.index_in(form, candidates).fill_null(-1).to_numpy()[word_ids]
            for form in forms
        ]
    )
    form_idx, pair_idx = np.nonzero(term_ids >= 0)
    packed = term_ids[form_idx, pair_idx].astype(np.int64) << 32 | word_ids[pair_idx]
    order = np.lexsort((packed, text_ids[pair_idx]))
    return group_by_segment(text_ids[pair_idx][order], len(texts), packed[order])


def _greedy_set_cover(
    texts: np.ndarray,
    terms: np.ndarray,
    words: np.ndarray,
    labels: np.ndarray,
    n_seeds: int,
) -> Iterator[int]:
    """Starting from the seed terms, repeatedly yield the term that covers the most new words in toxic texts.

    A text contributes only as many words as it still needs to be covered. Each match in a non-toxic text is penalised.
    """
    pair_keys = texts << 32 | words
    penalties = np.bincount(
        terms[labels[texts] == 0], minlength=terms.max(initial=0) + 1
    )
    n_remaining = _WORDS_TO_EXPLAIN * labels.astype(int)
    is_selected = terms < n_seeds
    while True:
        n_remaining -= np.bincount(
            np.unique(pair_keys[is_selected]) >> 32, minlength=len(labels)
        )
        is_uncovered = (n_remaining[texts] > 0) & ~np.isin(
            pair_keys, pair_keys[is_selected]
        )
        texts, terms, pair_keys = (
            texts[is_uncovered],
            terms[is_uncovered],
            pair_keys[is_uncovered],
        )
        run_starts = np.flatnonzero(is_run_start(texts << 32 | terms))
        coverage = np.minimum(
            np.diff(run_starts, append=len(texts)), n_remaining[texts[run_starts]]
        )
        n_texts, n_words = (
            np.bincount(terms[run_starts], weights, len(penalties))
            for weights in (None, coverage)
        )
        gains = np.where(n_texts > 1, n_words - penalties, 0)
        if gains.max() < _MIN_TERM_COUNT:
            return
        yield gains.argmax()
        is_selected = terms == gains.argmax()


def _find_false_positive_words(counts: DataFrame, terms: list[str]) -> list[str]:
    """Return the words that match a term without being one and that occur in multiple, mostly non-toxic texts."""
    lexicon = Lexicon(terms)
    match_udf = make_kernel_udf(
        lambda words: pa.array(match_terms(lexicon, words)[0] >= 0), "boolean"
    )
    words = counts.where("2 * n_toxic < n_uses").where(
        ~col("term").endswith(STEM_MARK) & ~col("term").isin(terms)
    )
    return sorted(words.where(match_udf("term")).toArrow()["term"].to_pylist())
