"""Dense features for the toxicity classifier, vectorized over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from mastline.llm import arrays
from mastline.llm.arrays import RaggedArray

# Common insults and profanities in English, French, German and Spanish. The rest of the lexicon is learned.
SEED_INSULTS = """
    asshole bastard bitch cretin dumb dumbass fuck fucking idiot idiots imbecile jerk loser moron scum shit stupid
    abruti connard connasse crétin débile merde salaud salope
    arschloch depp dummkopf mistkerl scheiße schwachkopf trottel vollidiot
    cabrón estúpido gilipollas idiota imbécil mierda pendejo puta"""
# Second-person pronouns in the same languages.
SECOND_PERSON_PRONOUNS = """
    u ur you your yours yourself
    ta tes toi ton tu vos votre vous
    dein deine dich dir du euch euer ihr
    te ti tú tus usted ustedes vosotros"""
# Leetspeak characters used to evade filters, and the letters they replace.
STAND_INS = b"013457@$!*"
STOOD_FOR = b"oieastasi*"

STEM_BYTES = (5, 6, 7)
WEIGHT_TIERS = (0.2, 0.5, 0.75)
PROXIMITY_WINDOW_WORDS = 4


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_LETTER = _byte_class(string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)))
_LEET_CHAR = _byte_class(STAND_INS)
_PUNCTUATION = _byte_class(string.punctuation.encode())
_LEET_TRANSLATION = np.frombuffer(bytes.maketrans(STAND_INS, STOOD_FOR), np.uint8)


class NormalizedWords:
    """A batch of texts tokenized into lowercase words, with leetspeak mapped back to letters."""

    def __init__(self, texts: pa.Array):
        self.bytes = arrays.encode_utf8(pc.utf8_lower(texts))
        data = self.bytes.values
        self.letters = _LETTER[data]
        # Treat Latin-1 symbols and typographic symbols from U+2000 as word separators, matched by UTF-8 lead byte.
        for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
            self.letters[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
            ] = False
        is_leet = _LEET_CHAR[data]
        self.stand_ins = is_leet & np.roll(self.letters, -1)
        self.stand_ins |= is_leet & np.roll(self.stand_ins, -1)
        self._unmasked = _LEET_TRANSLATION[data]
        self._starts, ends = arrays.find_true_runs(self.letters | self.stand_ins)
        self.lengths = ends - self._starts
        hashes = arrays.hash_spans(self._unmasked, self._starts, ends).view(np.int64)
        self.hashes = RaggedArray(
            hashes, np.searchsorted(self._starts, self.bytes.offsets)
        )

    def stems(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of word prefixes, used to match inflected forms, and the word index of each."""
        word_idx = [np.flatnonzero(self.lengths >= length) for length in STEM_BYTES]
        lengths, word_idx = np.repeat(
            STEM_BYTES, [len(indices) for indices in word_idx]
        ), np.concatenate(word_idx)
        starts = self._starts[word_idx]
        return (
            ~arrays.hash_spans(self._unmasked, starts, starts + lengths).view(np.int64),
            word_idx,
        )


@dataclass(frozen=True)
class Lexicon:
    """Hashes of words and stems, each with a weight from 0 to 1 in every column of ``weights``."""

    terms: np.ndarray
    weights: np.ndarray


class Featurizer:
    def __init__(self, lexicon: Lexicon):
        self._terms = pd.Index(lexicon.terms)
        # Out-of-vocabulary terms get index -1, which selects this appended row of zeros.
        self._weights = np.vstack(
            [lexicon.weights, np.zeros(lexicon.weights.shape[1], np.float32)]
        )
        self._insults, self._pronouns = (
            pd.Index(NormalizedWords(pa.array([word_list])).hashes.values).unique()
            for word_list in (SEED_INSULTS, SECOND_PERSON_PRONOUNS)
        )

    def features(self, texts: pa.Array, weight_idx: int = -1) -> pa.ListArray:
        """Return one feature vector per text, using column ``weight_idx`` of the lexicon weights."""
        return arrays.matrix_to_arrow(
            np.column_stack([*self.columns(texts, weight_idx).values()]).astype(
                np.float64
            )
        )

    def columns(self, texts: pa.Array, weight_idx: int = -1) -> dict[str, np.ndarray]:
        """Return a mapping from feature name to an array with one value per text."""
        words = NormalizedWords(texts)
        stems, word_idx = words.stems()
        word_weights = self._weights[
            self._terms.get_indexer(words.hashes.values), weight_idx
        ]
        stem_weights = np.zeros_like(word_weights)
        np.maximum.at(
            stem_weights,
            word_idx,
            self._weights[self._terms.get_indexer(stems), weight_idx],
        )
        seed_weights = (self._insults.get_indexer(words.hashes.values) >= 0).astype(
            np.float32
        )
        max_weights = np.maximum.reduce([word_weights, stem_weights, seed_weights])
        is_pronoun = self._pronouns.get_indexer(words.hashes.values) >= 0
        return {
            **_density_features("word", words.hashes, word_weights),
            **_density_features("stem", words.hashes, stem_weights),
            **_density_features("any", words.hashes, max_weights),
            "seed_share": _flagged_fraction(words.hashes, seed_weights > 0),
            **_proximity_features(
                words.hashes, is_pronoun, max_weights >= WEIGHT_TIERS[1]
            ),
            **_style_features(texts, words),
        }


def _flagged_fraction(elements: RaggedArray, mask: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's words or bytes selected by ``mask``."""
    return elements.where(mask).sizes / np.maximum(elements.sizes, 1)


def _density_features(
    prefix: str, words: RaggedArray, weights: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each text's maximum weight, and the count and fraction of words at or above each weight tier."""
    counts = {tier: words.where(weights >= tier).sizes for tier in WEIGHT_TIERS}
    return {
        f"{prefix}_peak": words.reduce(np.maximum, weights),
        **{f"{prefix}_hits_{tier}": count for tier, count in counts.items()},
        **{
            f"{prefix}_share_{tier}": count / np.maximum(words.sizes, 1)
            for tier, count in counts.items()
        },
    }


def _proximity_features(
    words: RaggedArray, is_pronoun: np.ndarray, is_toxic: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the second-person pronoun rate, the count of toxic words near one, and the closest pair's proximity."""
    hits = RaggedArray(np.arange(len(is_toxic)), words.offsets).where(is_toxic)
    pronoun_positions = np.concatenate(
        [[-1], np.flatnonzero(is_pronoun), [len(is_pronoun)]]
    )
    next_idx = np.searchsorted(pronoun_positions, hits.values)
    prev_pos = pronoun_positions[next_idx - 1]
    next_pos = pronoun_positions[next_idx]
    text_idx = hits.owners()
    distance = np.minimum(
        np.where(prev_pos >= words.offsets[text_idx], hits.values - prev_pos, np.inf),
        np.where(
            next_pos < words.offsets[text_idx + 1], next_pos - hits.values, np.inf
        ),
    )
    return {
        "pronouns": _flagged_fraction(words, is_pronoun),
        "addressed_hits": hits.where(distance <= PROXIMITY_WINDOW_WORDS).sizes,
        "closeness": hits.reduce(np.maximum, 1 / (1 + distance)),
    }


def _style_features(texts: pa.Array, words: NormalizedWords) -> dict[str, np.ndarray]:
    cased = arrays.encode_utf8(texts)
    data = words.bytes.values
    is_repeat = words.letters & (data == np.roll(data, 1))
    is_single_char = words.lengths == 1
    return {
        "length": np.log1p(words.hashes.sizes),
        "capitals": _flagged_fraction(
            cased, (cased.values >= ord("A")) & (cased.values <= ord("Z"))
        ),
        "punctuation": _flagged_fraction(words.bytes, _PUNCTUATION[data]),
        "exclamations": _flagged_fraction(words.bytes, data == ord("!")),
        "stand_ins": _flagged_fraction(words.bytes, words.stand_ins),
        "stretched_letters": _flagged_fraction(
            words.bytes, is_repeat & np.roll(is_repeat, 1)
        ),
        "spaced_letters": _flagged_fraction(
            words.hashes,
            is_single_char
            & np.roll(is_single_char, 1)
            & ~arrays.run_start_mask(words.hashes.owners()),
        ),
    }
