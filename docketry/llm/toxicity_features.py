"""Dense text features for the toxicity model, and document frequencies for its lexicon.

Normalization and spelling checks run once per distinct word in a batch.
"""

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docketry.llm.batches import from_binary, find_run_starts

# Trees break split ties by feature order, so features not diluted by text length come first.
FEATURES = (
    "word_peak",
    "stem_peak",
    "word_total",
    "stem_total",
    "word_density",
    "stem_density",
    "insult_density",
    "words",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "shouting_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

# Common English insults, matched even if they never appear in the training data.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "dumb",
    "fool",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "scum",
    "stupid",
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "youre",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "vous",
    "votre",
    "tú",
    "usted",
    "ustedes",
    "vosotros",
)

# Prefix lengths for stemming, since inflected forms of a word share a prefix.
_STEM_LENGTHS = (4, 5)
_STRONG_TERM_THRESHOLD = 0.5

# Digits and symbols used as substitutes for letters.
_LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")
_EDGE_PUNCTUATION = string.punctuation.replace("@", "").replace("$", "") + "¡¿«»“”„‘’…"
_TRIPLE_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")


@dataclass(frozen=True)
class Lexicon:
    """Words and stems (suffixed with ``*``), each with a row of strengths between 0 and 1.

    Each column of ``strengths`` is fitted on a different subset of the training data.
    """

    terms: list[str]
    strengths: np.ndarray

    def look_up(
        self,
        forms: Iterable[pa.Array],
        vocab_ids: np.ndarray,
        column_indices: np.ndarray,
    ) -> np.ndarray:
        """Return the maximum strength over the forms of each of ``vocab_ids``, or 0 if not found."""
        terms = pa.array(self.terms, pa.string())
        term_indices = np.array(
            [pc.index_in(form, terms).fill_null(-1) for form in forms]
        )
        matched = np.flatnonzero((term_indices >= 0).any(axis=0)[vocab_ids])
        padded_strengths = np.pad(self.strengths, ((0, 1), (0, 0)))
        strengths = np.zeros(len(vocab_ids))
        strengths[matched] = padded_strengths[
            term_indices[:, vocab_ids[matched]], column_indices[matched]
        ].max(axis=0)
        return strengths


class Words:
    """A tokenized batch: word i has vocabulary id ``spelling[i]`` and text index ``text[i]``."""

    def __init__(self, texts: pa.Array):
        word_lists = pc.utf8_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        self.text = pc.list_parent_indices(word_lists).to_numpy()
        self.spelling = encoded.indices.to_numpy()
        self.written = pc.utf8_trim(encoded.dictionary, _EDGE_PUNCTUATION)

        lowercased = pc.utf8_lower(self.written)
        has_letters = pc.utf8_is_lower(lowercased)
        is_irregular = pc.or_(
            pc.invert(pc.utf8_is_alpha(lowercased)),
            pc.match_substring_regex(lowercased, _TRIPLE_LETTER_PATTERN),
        )
        self.obfuscated = pc.and_(has_letters, is_irregular)
        deobfuscated = [
            _deobfuscate_word(word)
            for word in lowercased.filter(self.obfuscated).to_pylist()
        ]
        self.plain = pc.replace_with_mask(
            lowercased, self.obfuscated, pa.array(deobfuscated, lowercased.type)
        )

    def stems(self) -> Iterator[pa.Array]:
        """Yield the stemmed vocabulary for each stem length."""
        for stem_length in _STEM_LENGTHS:
            yield pc.utf8_replace_slice(self.plain, stem_length, 1 << 30, "*")

    def having(self, vocab_mask: pa.Array) -> np.ndarray:
        """Return the positions of words whose vocabulary entry is set in ``vocab_mask``."""
        return np.flatnonzero(vocab_mask.to_numpy(zero_copy_only=False)[self.spelling])


def count_document_frequencies(
    texts: pa.Array, group_ids: np.ndarray, num_groups: int
) -> Iterator[pa.RecordBatch]:
    """Yield the per-group document frequency of each word and stem."""
    words = Words(texts)
    for terms in (words.plain, *words.stems()):
        encoded = terms.dictionary_encode()
        num_terms = len(encoded.dictionary)
        pair_keys = np.sort(
            words.text * num_terms + encoded.indices.to_numpy()[words.spelling]
        )
        text_ids, term_ids = np.divmod(
            pair_keys[find_run_starts(pair_keys)], max(num_terms, 1)
        )
        counts = np.bincount(
            term_ids * num_groups + group_ids[text_ids],
            minlength=num_terms * num_groups,
        ).astype(np.int32)
        count_lists = pa.ListArray.from_arrays(
            np.arange(num_terms + 1, dtype=np.int32) * num_groups, counts
        )
        yield pa.record_batch({"term": encoded.dictionary, "counts": count_lists})


def extract_text_features(
    texts: pa.Array, lexicon: Lexicon, column_indices: np.ndarray
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, using its lexicon column from ``column_indices``."""
    words = Words(texts)
    word_counts = np.maximum(np.bincount(words.text, minlength=len(texts)), 1)

    def sum_per_text(
        positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(words.text[positions], weights, len(texts))

    def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, words.text[positions], values)
        return maxima

    word_columns = column_indices[words.text]
    word_strengths = lexicon.look_up([words.plain], words.spelling, word_columns)
    stem_strengths = lexicon.look_up(words.stems(), words.spelling, word_columns)
    features = {"words": np.log(word_counts)}
    for name, strengths in (("word", word_strengths), ("stem", stem_strengths)):
        positions = np.flatnonzero(strengths)
        # The fourth power lets one strong term outweigh many weak ones.
        features[f"{name}_total"] = sum_per_text(positions, strengths[positions] ** 4)
        features[f"{name}_density"] = features[f"{name}_total"] / word_counts
        features[f"{name}_peak"] = max_per_text(positions, strengths[positions])

    insult_positions = words.having(pc.is_in(words.plain, pa.array(INSULTS)))
    pronoun_positions = words.having(pc.is_in(words.plain, pa.array(SECOND_PERSON)))
    toxic_positions = np.union1d(
        insult_positions,
        np.flatnonzero(
            np.maximum(word_strengths, stem_strengths) >= _STRONG_TERM_THRESHOLD
        ),
    )
    is_all_caps = pc.and_(
        pc.utf8_is_upper(words.written), pc.greater(pc.utf8_length(words.written), 1)
    )
    features |= {
        "insult_density": sum_per_text(insult_positions) / word_counts,
        "second_person_density": sum_per_text(pronoun_positions) / word_counts,
        "second_person_proximity": max_per_text(
            toxic_positions,
            _inverse_distance(toxic_positions, pronoun_positions, words.text),
        ),
        "shouting_rate": sum_per_text(words.having(is_all_caps)) / word_counts,
        "obfuscation_rate": sum_per_text(words.having(words.obfuscated)) / word_counts,
        "capital_rate": _byte_rate(texts, string.ascii_uppercase),
        "punctuation_rate": _byte_rate(texts, string.punctuation),
        "exclamation_rate": _byte_rate(texts, "!"),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _deobfuscate_word(word: str) -> str:
    """Normalize an obfuscated word, e.g. ``1d10t``, ``i.d.i.o.t`` or ``idiooot`` to ``idiot``."""
    return _REPEATED_CHAR_PATTERN.sub(
        r"\1", "".join(filter(str.isalpha, word.translate(_LEETSPEAK_MAP)))
    )


def _inverse_distance(
    positions: np.ndarray, target_positions: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each word's inverse distance to the nearest target in the same text, or 0 if none."""
    if not len(target_positions):
        return np.zeros(len(positions))
    next_indices = np.searchsorted(target_positions, positions)
    neighbors = target_positions.take([next_indices - 1, next_indices], mode="clip")
    return np.max(
        (text_ids[neighbors] == text_ids[positions])
        / np.maximum(abs(neighbors - positions), 1),
        axis=0,
    )


def _byte_rate(texts: pa.Array, characters: str) -> np.ndarray:
    data, offsets = from_binary(texts)
    mask = data.tobytes().translate(
        bytes(chr(byte) in characters for byte in range(256))
    )
    match_positions = np.flatnonzero(np.frombuffer(mask, bool))
    return np.diff(np.searchsorted(match_positions, offsets)) / np.maximum(
        np.diff(offsets), 1
    )
