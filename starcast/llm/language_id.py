"""Two-stage language identification: predict the language family, then the language within it.

The family is predicted by one-vs-rest linear support vector machines (SVMs). The language is then chosen by one-vs-one
voting within that family, so each classifier only has to separate two closely related languages. All classifiers use
the same features: hashed counts of byte n-grams (n = 1 to 3) over the letters of a text.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.batches import SLICE_BYTES, build_byte_mask, map_texts
from starcast.llm.documents import count_by_label, sample_per_class
from starcast.llm.optimize import minimize, sigmoid
from starcast.plans.ranking import top_k
from starcast.session import create_local_dataframe

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_HASH_BITS = 15
# Odd multipliers for hashing byte unigrams, bigrams and trigrams.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# Maps all non-letter ASCII bytes to 0.
_LETTER_CODES = np.arange(256, dtype=np.uint32) * build_byte_mask(
    [*ascii_lowercase.encode(), *range(128, 256)]
)
# Sigmoid slope that maps a margin of 1 (the training target) to 98% confidence.
_MARGIN_SLOPE = 4.0
_PROFILE_TYPE = pa.struct(
    {"buckets": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "family": pa.string()}
)


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. ``sample_size`` caps the whole documents per class of each SVM; ``cost`` is the SVM's C."""

    sample_size: int = 1_000
    cost: float = 1.0


@dataclass(frozen=True)
class LanguageFamily:
    """Related languages. ``duels`` holds one-vs-one weights, one column per pair; the first language is positive."""

    name: str
    languages: list[str]
    duels: np.ndarray

    def choose(self, buckets: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the language with the most votes and a confidence from its minimum margin, which also breaks ties."""
        votes = dict.fromkeys(self.languages, 0)
        min_margins = dict.fromkeys(self.languages, np.inf)
        for pair, margin in zip(
            combinations(self.languages, 2),
            (values @ self.duels[buckets]).tolist(),
            strict=True,
        ):
            for language, signed_margin in zip(pair, (margin, -margin), strict=True):
                votes[language] += signed_margin > 0
                min_margins[language] = min(min_margins[language], signed_margin)
        winner = max(
            self.languages,
            key=lambda language: (votes[language], min_margins[language]),
        )
        return winner, sigmoid(_MARGIN_SLOPE * min_margins[winner])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier. ``weights`` holds the one-vs-rest weights, one column per family."""

    families: list[LanguageFamily]
    weights: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Classify each row's full text, returning ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``family``.

        The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties go to the code that sorts first. Other columns are ignored; empty input gives an empty result.
        """
        prediction = map_texts("text", self._guess, _PREDICTION_TYPE)
        return docs.select("doc_id", prediction.alias("guess")).select(
            "doc_id", "guess.*"
        )

    def _guess(self, text: str) -> tuple[str, float, str | None]:
        if not self.families or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, None
        buckets, values = _compute_ngram_profile(text)
        margins = values @ self.weights[buckets]
        family = self.families[margins.argmax()]
        second_best, best = sorted([-np.inf, *margins.tolist()])[-2:]
        language, confidence = family.choose(buckets, values)
        return (
            language,
            float(confidence * sigmoid(_MARGIN_SLOPE * (best - second_best) / 2)),
            family.name,
        )


def fit_language_model(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
) -> LanguageModel:
    """Fit a model on documents with a ``lang`` label (up to 1,000 languages), using one task per classifier."""
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    counts = count_by_label(labels)
    if not counts:
        return LanguageModel([], np.zeros((1 << _HASH_BITS, 0)))
    family_by_language = {
        language: name for name, languages in families.items() for language in languages
    }
    family_members = {}
    for language in sorted(counts):
        family_members.setdefault(
            family_by_language.get(language, language), []
        ).append(language)

    problems = [
        (languages, sorted(counts.keys() - languages))
        for languages in family_members.values()
    ]
    end_offsets = [len(problems)]
    for languages in family_members.values():
        problems += [
            ([first], [second]) for first, second in combinations(languages, 2)
        ]
        end_offsets.append(len(problems))
    weights = _fit_binary_classifiers(
        sample_per_class(docs, labels, counts, settings.sample_size), problems, settings
    )
    ovr_weights, *ovo_weights = map(
        np.ascontiguousarray, np.split(weights, end_offsets[:-1], axis=1)
    )
    return LanguageModel(
        list(map(LanguageFamily, family_members, family_members.values(), ovo_weights)),
        ovr_weights,
    )


def _fit_binary_classifiers(
    sample: DataFrame, problems: list[tuple[list, list]], settings: LanguageSettings
) -> np.ndarray:
    """Fit one SVM per (positive languages, negative languages) problem and return their weights as columns."""
    assignments = [
        (language, problem_id, target)
        for problem_id, classes in enumerate(problems)
        for target, languages in zip((1, -1), classes, strict=True)
        for language in languages
    ]
    examples = sample.select(
        "doc_id",
        "label",
        map_texts("text", _compute_ngram_profile, _PROFILE_TYPE).alias("profile"),
    )
    # Safe to broadcast: the row count is at most quadratic in the number of languages.
    assignments = F.broadcast(
        create_local_dataframe(
            sample.sparkSession, assignments, "label string, contest int, side int"
        )
    )
    sample_order = [F.xxhash64("doc_id", "contest"), "label"]
    training_rows = top_k(
        examples.join(assignments, "label"),
        ["contest", "side"],
        sample_order,
        settings.sample_size,
    )

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("side", "ascending"), ("place", "ascending")])
        weights = _fit_svm(
            table["profile"].combine_chunks(), table["side"].to_numpy(), settings.cost
        )
        return pa.table(
            {"contest": table["contest"][:1], "weights": [weights.astype(np.float32)]}
        )

    partitioned = training_rows.repartitionById(len(problems), F.col("contest"))
    fitted = (
        partitioned.groupBy("contest")
        .applyInArrow(fit, "contest int, weights array<float>")
        .toArrow()
    )
    weight_matrix = np.zeros((1 << _HASH_BITS, len(problems)), np.float32)
    for problem_id, weights in zip(
        fitted["contest"].to_pylist(), fitted["weights"], strict=True
    ):
        weight_matrix[:, problem_id] = weights.values.to_numpy()
    return weight_matrix


def _fit_svm(profiles: pa.StructArray, targets: np.ndarray, cost: float) -> np.ndarray:
    """Return the weights that minimize half their squared L2 norm plus ``cost`` times the total squared hinge loss."""
    row_indices = pc.list_parent_indices(profiles.field("buckets")).to_numpy()
    buckets, values = (field.flatten().to_numpy() for field in profiles.flatten())

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(
            1
            - targets
            * np.bincount(row_indices, values * weights[buckets], len(targets)),
            0,
        )
        hinge_term = np.bincount(
            buckets, values * (targets * slack)[row_indices], len(weights)
        )
        return (
            weights @ weights / 2 + cost * (slack @ slack),
            weights - 2 * cost * hinge_term,
        )

    return minimize(loss_and_gradient, np.zeros(1 << _HASH_BITS), tolerance=1e-4)


def _compute_ngram_profile(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector: the n-gram hash buckets and the square roots of their relative frequencies."""
    text_bytes = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    counts = None
    for start in range(0, len(text_bytes), SLICE_BYTES):
        unigrams = _LETTER_CODES[text_bytes[start : start + SLICE_BYTES + 2]]
        bigrams = unigrams[:-1] << 8 | unigrams[1:]
        trigrams = bigrams[:-1] << 8 | unigrams[2:]
        hashes = [
            ngrams[:SLICE_BYTES] * factor
            for ngrams, factor in zip((unigrams, bigrams, trigrams), _HASH_MULTIPLIERS)
        ]
        slice_counts = np.bincount(
            np.concatenate(hashes) >> (32 - _HASH_BITS), minlength=1 << _HASH_BITS
        )
        counts = slice_counts if counts is None else counts + slice_counts
    counts[0] = 0  # Discard n-grams that contain no letters.
    buckets = np.flatnonzero(counts > 0)
    nonzero_counts = counts[buckets].astype(np.float32)
    return buckets.astype(np.int32), np.sqrt(nonzero_counts / nonzero_counts.sum())
