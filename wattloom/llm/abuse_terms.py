"""Match lexicon terms in a batch of texts and score each match's context to tell abusive use from mere mention."""

from __future__ import annotations

import math
import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm.arrays import lengths_to_offsets
from wattloom.llm.lexicon import Lexicon
from wattloom.llm.words import Words, build_byte_class_table

# Cue words for second-person address, reported speech and negation in English, German, French and Spanish.
SECOND_PERSON_CUES = "you your youre yourself u ur dich dir dein deine bist tu toi vous eres tú usted sois".split()
REPORTED_SPEECH_CUES = (
    "said says called calls calling wrote quoted word term insult slur means "
    "sagte nannte wort beleidigung traité mot insulte dijo llamó palabra insulto"
).split()
NEGATION_CUES = "not never nicht kein keine pas jamais nunca".split()

# Sentence and clause delimiters.
_SENTENCE_ENDS = b".!?\n"
_CLAUSE_ENDS = b".!?\n,;()"
# Maps similar-sounding letters to a canonical letter.
_PHONETIC_MAP = str.maketrans("kqyz", "ccis")
_MIN_CONSONANT_SKELETON_LENGTH = 6
# Maps digits and symbols to the letters they replace in leetspeak.
_LEETSPEAK_MAP = str.maketrans("013457@$", "oieastas")
_OBFUSCATION_PATTERN = "[0-9@$*]|" + "|".join(
    3 * letter for letter in string.ascii_lowercase
)
_QUOTE = '"'
_BYTE_CLASSES = build_byte_class_table(rb"[0-9a-z@$*\x80-\xFF]", _QUOTE.encode())
# Applied in order: invisible characters, typographic quotes, dashes and ellipses, then other word separators.
_CLEANUP_RULES = (
    (r"[\x{AD}\x{200B}-\x{200D}\x{2060}\x{FEFF}]", ""),
    ("[“”„«»]", _QUOTE),
    ("[–—…]", ","),
    (r"[@$*]{3,}|[^\x00-\x7F\pL\pM\pN]", " "),
)


def undisguised(word: str) -> str:
    """Normalize leetspeak and repeated letters: `1d10t` and `idiooot` become `idiot`. Numbers are left unchanged."""
    word = word.strip("*")
    return (
        re.sub(r"(.)\1{2,}+", r"\1", word.translate(_LEETSPEAK_MAP))
        if any(map(str.isalpha, word))
        else word
    )


def tokenize_and_normalize(texts: pa.Array) -> tuple[Words, pa.Array]:
    """Tokenize texts into lowercase words and quotation marks. Returns the tokens and their deobfuscated vocabulary."""
    texts = pc.utf8_lower(texts)
    for pattern, replacement in _CLEANUP_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    words = Words.of(texts, _BYTE_CLASSES)
    vocab = words.vocabulary.cast(pa.string())
    is_obfuscated = pc.match_substring_regex(vocab, _OBFUSCATION_PATTERN)
    normalized = pa.array(
        map(undisguised, vocab.filter(is_obfuscated).to_pylist()), pa.string()
    )
    return words, pc.replace_with_mask(vocab, is_obfuscated, normalized)


def match_terms(lexicon: Lexicon, vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the matching term (-1 if none) and the edit distance for each word."""
    matches = map(lexicon.match, vocab.to_numpy(zero_copy_only=False))
    records = np.fromiter(
        matches, [("term", np.int32), ("edits", np.int32)], len(vocab)
    )
    return records["term"].copy(), records["edits"].copy()


def is_spelling_variant(word: str, term: str) -> bool:
    """Check whether a fuzzy match is a spelling variant of the term (`pathetik`) rather than another word (`where`).

    Variants may be plurals or have masked, doubled or similar-sounding letters. Vowel differences are ignored only
    for longer terms.
    """

    def phonetic_key(spelling: str) -> str:
        letters = spelling.translate(_PHONETIC_MAP)
        if len(term) >= _MIN_CONSONANT_SKELETON_LENGTH:
            letters = letters[0] + re.sub("[aeiou]", "", letters[1:])
        return re.sub(r"([^aeiou])\1+|(.)\2+$", r"\1\2", letters).removesuffix("s")

    return "*" in word or phonetic_key(word) == phonetic_key(term)


@dataclass(frozen=True)
class ContextConfig:
    """Context window settings for scoring a match.

    A cue applies up to `window` words from the match. Reported-speech and negation cues must be in the same clause,
    and second-person cues in the same sentence. A quoted match counts as a mention unless the quotation is longer than
    `longest_quotation` words (unlimited by default).
    """

    window: int = 4
    longest_quotation: float = math.inf


@dataclass(frozen=True)
class TermMatches:
    """Lexicon matches, where `at` holds their token positions in `words`.

    `mention` scores whether a term is only quoted, reported or negated, and `address` whether it is directed at the
    reader. Both range from 0 to 1.
    """

    words: Words
    at: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    mention: np.ndarray
    address: np.ndarray

    @classmethod
    def of(
        cls, lexicon: Lexicon, texts: pa.Array, context: ContextConfig = ContextConfig()
    ) -> TermMatches:
        """Find and score matches in `texts`.

        A fuzzy match that is not a spelling variant is kept only if a confident match is within its context window.
        """
        words, vocab = tokenize_and_normalize(texts)
        terms, edits = match_terms(lexicon, vocab)
        is_confident = terms >= 0
        for vocab_id in np.flatnonzero(edits).tolist():
            is_confident[vocab_id] = is_spelling_variant(
                vocab[vocab_id].as_py(), lexicon.terms[terms[vocab_id]]
            )
        positions = np.flatnonzero(terms[words.codes] >= 0)

        offsets = np.arange(-context.window, context.window + 1)
        neighbors = np.clip(positions[:, None] + offsets, 0, len(words.codes) - 1)
        in_text = (neighbors == positions[:, None] + offsets) & (
            words.owner[neighbors] == words.owner[positions, None]
        )

        def same_span_mask(delimiters: bytes) -> np.ndarray:
            boundaries = np.flatnonzero(
                np.isin(np.arange(256), list(delimiters))[words.data]
            )
            span_ids = np.searchsorted(boundaries, words.starts[neighbors])
            return in_text & (span_ids == span_ids[:, offsets == 0])

        def vocab_mask(cues: list[str]) -> np.ndarray:
            return pc.is_in(vocab, pa.array(cues)).to_numpy(zero_copy_only=False)

        def score_cues(cues: list[str], scope: np.ndarray) -> np.ndarray:
            """Score cue proximity: 1 for an adjacent cue, decaying toward 0.5 at the window edge, and 0 for no cue."""
            is_cue = vocab_mask(cues)[words.codes[neighbors]] & scope & (offsets != 0)
            return (is_cue * (1 - (np.abs(offsets) - 1) / (2 * context.window))).max(
                axis=1
            )

        in_sentence = same_span_mask(_SENTENCE_ENDS)
        in_clause = same_span_mask(_CLAUSE_ENDS)
        quoted = _is_quoted(
            words,
            vocab_mask([_QUOTE])[words.codes],
            positions,
            context.longest_quotation,
        )
        mention = np.max(
            [
                quoted,
                score_cues(REPORTED_SPEECH_CUES, in_clause),
                score_cues(NEGATION_CUES, in_clause & (offsets < 0)),
            ],
            0,
        )
        keep_mask = (is_confident[words.codes[neighbors]] & in_sentence).any(axis=1)
        codes = words.codes[positions]
        fields = (
            positions,
            terms[codes],
            edits[codes],
            mention,
            score_cues(SECOND_PERSON_CUES, in_sentence),
        )
        return cls(words, *(values[keep_mask] for values in fields))

    @property
    def owner(self) -> np.ndarray:
        return self.words.owner[self.at]


def _is_quoted(
    words: Words, is_quote: np.ndarray, positions: np.ndarray, max_words: float
) -> np.ndarray:
    """Check whether each position is in a quotation of at most `max_words` words that closes within the same text."""
    n_quotes_before = lengths_to_offsets(is_quote)
    text_ids = words.owner[positions]
    quote_positions = np.append(np.flatnonzero(is_quote), len(is_quote))
    opening = quote_positions[n_quotes_before[positions] - 1]
    closing = quote_positions[n_quotes_before[positions]]
    is_open = (
        n_quotes_before[positions] - n_quotes_before[words.offsets[text_ids]]
    ) % 2 == 1
    return (
        is_open
        & (closing < words.offsets[text_ids + 1])
        & (closing - opening - 1 <= max_words)
    )
