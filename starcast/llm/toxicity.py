"""Toxicity classification with multiple-instance learning: a document is toxic if at least one of its sentences is.

A sentence's probability is a logistic function of its toxic terms, and a document's is the noisy-OR of its sentences,
``1 - (1 - leak) * product(1 - p)``. Only documents are labeled; maximizing their likelihood trains the sentence
model, which can then identify the offending sentences. The leak is the probability of toxicity not explained by any
term. It is applied once per document, so length alone never makes a text toxic.

An ambiguous word is usually harmless in isolation, but rarely when it co-occurs with similar words. The sentence model
therefore also uses a context feature: the fraction of the document's sentences that contain a toxic term, not counting
the sentence being scored.
"""

import warnings
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.batches import (
    build_byte_mask,
    build_list_array,
    map_slices,
    split_texts,
)
from starcast.llm.documents import count_by_label, sample_per_class
from starcast.llm.optimize import minimize, sigmoid
from starcast.plans.scratch import materialize, scratch_scope

THRESHOLD = 0.7
# A word's terms are the word itself and its prefixes of these lengths, which generalize to its inflected forms.
# Within a sentence, each word is represented by its most toxic term.
STEM_LENGTHS = (4, 5, 7)

_PREDICTION_TYPE = "struct<score: double, offending: array<struct<start: bigint, length: bigint, score: double>>>"
_BAG_TYPE = "struct<sentences: array<array<int>>, context: double>"
_SENTENCE_END = build_byte_mask(b".!?")
_SPACE = build_byte_mask(b" \t")
# Keeps the parameters shared by all terms finite when the classes are perfectly separable.
_WEAK_PENALTY = 0.01
# The context feature is roughly linear in the fraction of sentences with toxic terms up to this value, then logarithmic.
_CONTEXT_SHARE = 0.05


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    The model is fitted on at most ``sample_size`` untruncated documents per class, which also bounds the vocabulary.
    It uses every term whose overrepresentation in toxic documents has a log-likelihood ratio of at least
    ``min_evidence``. A term's weight is a learned linear function of that overrepresentation, which lets rare terms
    share statistical strength with the others, plus a per-term residual with L2 penalty ``shrinkage``.
    """

    sample_size: int = 5_000
    min_evidence: float = 10.0
    shrinkage: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model, with ``terms`` sorted from most to least toxic.

    A sentence's logit is ``bias`` plus its term weights and weighted context. Sentences with no known terms score 0.
    """

    terms: pa.Array
    weights: np.ndarray
    bias: float
    leak: float
    context_weight: float = 0.0

    def judge(self, text: Column | str, sentence_threshold: float = 0.5) -> Column:
        """Return a struct of the text's ``score`` and its ``offending`` sentences, those at or above the threshold.

        Each sentence has a 0-based ``start`` and a ``length`` in code points, and its own ``score``. Every sentence is
        scored regardless of text length. Null and empty texts score ``leak``, and identical texts get the same score.
        """
        return map_slices(
            text,
            partial(map, partial(self._judge_slice, sentence_threshold)),
            _PREDICTION_TYPE,
        )

    def _judge_slice(
        self, sentence_threshold: float, texts: pa.Array
    ) -> pa.StructArray:
        sentences = _split_sentences(texts)
        term_ids = _lookup_term_ids(self.terms, sentences.values)
        doc_offsets = sentences.offsets.to_numpy()
        doc_indices = _get_parent_indices(sentences)
        has_toxic_term = np.diff(term_ids.offsets) > 0
        term_logits = _sum_by_group(
            _get_parent_indices(term_ids),
            self.weights[term_ids.values.to_numpy()],
            len(term_ids),
        )
        context_logits = (
            self.context_weight
            * _compute_context(sentences, has_toxic_term)[doc_indices]
        )
        logits = np.where(
            has_toxic_term, self.bias + term_logits + context_logits, -np.inf
        )
        scores = sigmoid(logits)
        noisy_or = 1 - (1 - self.leak) * np.exp(
            -_sum_by_group(doc_indices, np.logaddexp(0, logits), len(texts))
        )

        lengths = pc.utf8_length(sentences.values).to_numpy().astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        flagged = np.flatnonzero(scores >= sentence_threshold)
        spans = [
            starts[flagged] - starts[doc_offsets[doc_indices[flagged]]],
            lengths[flagged],
            scores[flagged],
        ]
        offending = pa.StructArray.from_arrays(spans, ["start", "length", "score"])
        return pa.StructArray.from_arrays(
            [
                pa.array(noisy_or),
                build_list_array(offending, np.searchsorted(flagged, doc_offsets)),
            ],
            ["score", "offending"],
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic`` 0 or 1), ignoring other values and labels with no document.

    If either class is missing or no term is discriminative, warn and return a model that flags nothing.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).filter(
        "label IN (0, 1)"
    )
    class_counts = count_by_label(labels)
    if len(class_counts) < 2:
        return _build_fallback_model("The labels lack toxic or clean documents")
    with scratch_scope(docs.sparkSession):
        sample = materialize(
            sample_per_class(docs, labels, class_counts, settings.sample_size)
        )
        toxic_terms = (
            _select_toxic_terms(sample, settings)
            .toArrow()
            .sort_by([("excess", "descending"), ("term", "ascending")])
        )
        terms = toxic_terms["term"].combine_chunks()
        log_ratios = toxic_terms["excess"].to_numpy()
        if len(terms) == 0:
            return _build_fallback_model("No term sets the toxic documents apart")
        bag = map_slices("text", partial(map, partial(_build_bags, terms)), _BAG_TYPE)
        examples = (
            sample.select("doc_id", "label", bag.alias("bag"))
            .toArrow()
            .sort_by("doc_id")
        )
    targets = examples["label"].to_numpy()
    class_weights = np.maximum(
        np.array([class_counts[0], class_counts[1]]) / settings.sample_size, 1.0
    )
    sample_weights = (class_weights / class_weights.min())[targets]
    fitted_params = _fit_noisy_or(
        examples["bag"].combine_chunks(),
        targets == 1,
        sample_weights,
        log_ratios,
        settings.shrinkage,
    )
    return ToxicityModel(terms, *fitted_params)


def score_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` (1 at or above the threshold) and ``offending`` for each input row.

    Other columns are ignored, and an empty table gives an empty result.
    """
    scored = docs.select("doc_id", model.judge("text").alias("judgement")).select(
        "doc_id", "judgement.*"
    )
    return scored.select(
        "doc_id",
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "offending",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows scoring below the threshold, including null texts and duplicates, with all columns and no shuffle."""
    return docs.filter(model.judge("text")["score"] < threshold)


def _build_fallback_model(reason: str) -> ToxicityModel:
    warnings.warn(f"{reason}, so the toxicity model flags nothing.", stacklevel=3)
    return ToxicityModel(pa.array([], pa.string()), np.zeros(0), bias=0.0, leak=0.0)


def _select_toxic_terms(sample: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Select terms significantly overrepresented in toxic documents' sentences, with the log ratio as ``excess``.

    Sentences are deduplicated first, and are labeled clean if they appear in any clean document.
    """
    split_docs = sample.select(
        "label",
        map_slices("text", partial(map, _split_sentences), "array<string>").alias(
            "sentences"
        ),
    )
    sentences = split_docs.select("label", F.explode("sentences").alias("sentence"))
    sentences = sentences.groupBy("sentence").agg(F.min("label").alias("label"))
    terms = sentences.select(
        "label",
        map_slices("sentence", partial(map, _extract_terms), "array<string>").alias(
            "terms"
        ),
    )
    counts = terms.select(
        "label", F.explode(F.array_distinct("terms")).alias("term")
    ).groupBy("term")
    counts = materialize(
        counts.agg(F.sum("label").alias("hits"), F.count("*").alias("n")).filter(
            "n > 1"
        )
    )

    n_toxic = F.col("hits")
    n = F.col("n")
    base_rate = F.col("usual")
    counts = counts.withColumn(
        "usual", counts.agg((F.sum(n_toxic) + 1) / (F.sum(n) + 2)).scalar()
    )
    outcomes = (n_toxic, base_rate), (n - n_toxic, 1 - base_rate)
    log_likelihood_ratio = sum(
        F.coalesce(count * F.ln(count / (n * rate)), F.lit(0.0))
        for count, rate in outcomes
    )
    log_ratio = F.ln(
        (n_toxic / base_rate + 1) / ((n - n_toxic) / (1 - base_rate) + 1)
    ).alias("excess")
    return counts.filter(
        (n_toxic > n * base_rate) & (log_likelihood_ratio >= settings.min_evidence)
    ).select("term", log_ratio)


def _fit_noisy_or(
    bags: pa.StructArray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    log_ratios: np.ndarray,
    shrinkage: float,
) -> tuple[np.ndarray, float, float, float]:
    """Fit term weights, bias, leak and context weight to ``_build_bags`` output by penalized maximum likelihood."""
    doc_indices = _get_parent_indices(bags.field("sentences"))
    sentences = bags.field("sentences").flatten()
    sentence_indices = _get_parent_indices(sentences)
    term_ids = sentences.flatten().to_numpy()
    context = bags.field("context").to_numpy()[doc_indices]
    penalties = np.append([_WEAK_PENALTY] * 5, np.full(len(log_ratios), shrinkage))

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, float, float, float]:
        (
            leak_logit,
            bias,
            shared_weight,
            log_ratio_coef,
            context_weight,
        ), residual_weights = (params[:5], params[5:])
        return (
            shared_weight + log_ratio_coef * log_ratios + residual_weights,
            bias,
            leak_logit,
            context_weight,
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias, leak_logit, context_weight = unpack_params(params)
        logits = (
            bias
            + _sum_by_group(sentence_indices, weights[term_ids], len(sentences))
            + context_weight * context
        )
        # Negative log-probability that each document is clean.
        clean_nll = (
            np.logaddexp(0, leak_logit)
            + _sum_by_group(doc_indices, np.logaddexp(0, logits), len(bags))
            + 1e-12
        )
        toxic_prob = -np.expm1(-clean_nll)
        loss = sample_weights @ np.where(is_toxic, -np.log(toxic_prob), clean_nll)
        doc_grad = sample_weights * np.where(is_toxic, 1 - 1 / toxic_prob, 1.0)
        sentence_grad = doc_grad[doc_indices] * sigmoid(logits)
        term_grad = _sum_by_group(
            term_ids, sentence_grad[sentence_indices], len(log_ratios)
        )
        leak_grad = doc_grad.sum() * sigmoid(leak_logit)
        shared_grad = [
            leak_grad,
            sentence_grad.sum(),
            term_grad.sum(),
            term_grad @ log_ratios,
            sentence_grad @ context,
        ]
        return (
            loss + penalties @ params**2 / 2,
            np.append(shared_grad, term_grad) + penalties * params,
        )

    weights, bias, leak_logit, context_weight = unpack_params(
        minimize(loss_and_gradient, np.zeros(len(penalties)))
    )
    return weights, float(bias), float(sigmoid(leak_logit)), float(context_weight)


def _split_sentences(texts: pa.Array) -> pa.ListArray:
    """Split texts after a newline, or after a period, question mark or exclamation mark followed by a space or tab."""
    return split_texts(
        texts,
        lambda data: (data[:-1] == ord("\n"))
        | (_SENTENCE_END[data[:-1]] & _SPACE[data[1:]]),
    )


def _split_words(sentences: pa.Array) -> pa.ListArray:
    return pc.ascii_split_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(sentences), r"[^\pL\pM\pN ]+", " ")
    )


def _expand_word_terms(words: pa.Array) -> list[pa.Array]:
    # The trailing space distinguishes a short word from the stem of a longer one.
    terminated = pc.binary_join_element_wise(words, "", " ")
    return [
        terminated,
        *[pc.utf8_slice_codeunits(terminated, 0, length) for length in STEM_LENGTHS],
    ]


def _extract_terms(sentences: pa.Array) -> pa.ListArray:
    words = _split_words(sentences)
    variants = _expand_word_terms(words.values)
    interleaved_indices = (
        np.arange(len(variants) * len(words.values))
        .reshape(len(variants), len(words.values))
        .T.ravel()
    )
    return build_list_array(
        pa.concat_arrays(variants).take(interleaved_indices),
        words.offsets.to_numpy() * len(variants),
    )


def _lookup_term_ids(known: pa.Array, sentences: pa.Array) -> pa.ListArray:
    """Return each sentence's distinct indices into the ``known`` vocabulary, using the lowest match for each word."""
    words = _split_words(sentences)
    encoded = words.values.dictionary_encode()
    dictionary_term_ids = pc.min_element_wise(
        *[pc.index_in(terms, known) for terms in _expand_word_terms(encoded.dictionary)]
    )
    term_ids = dictionary_term_ids.fill_null(-1).to_numpy()[encoded.indices.to_numpy()]
    matched = np.flatnonzero(term_ids >= 0)
    packed_pairs = np.unique(
        (np.searchsorted(words.offsets.to_numpy(), matched, "right") - 1) << 32
        | term_ids[matched]
    )
    return build_list_array(
        packed_pairs.astype(np.int32),
        np.searchsorted(packed_pairs >> 32, np.arange(len(sentences) + 1)),
    )


def _compute_context(sentences: pa.ListArray, has_toxic_term: np.ndarray) -> np.ndarray:
    """Compute each text's context feature; it is 0 if only one sentence has a toxic term, regardless of text length."""
    other_match_counts = np.maximum(
        _sum_by_group(_get_parent_indices(sentences), has_toxic_term, len(sentences))
        - 1,
        0,
    )
    return np.log1p(
        other_match_counts / np.maximum(np.diff(sentences.offsets), 1) / _CONTEXT_SHARE
    )


def _build_bags(known: pa.Array, texts: pa.Array) -> pa.StructArray:
    """Build one bag per text: its ``sentences`` with toxic terms, each as a list of term ids, and their ``context``."""
    sentences = _split_sentences(texts)
    term_ids = _lookup_term_ids(known, sentences.values)
    has_toxic_term = np.diff(term_ids.offsets) > 0
    matched = np.flatnonzero(has_toxic_term)
    bags = build_list_array(
        term_ids.take(matched), np.searchsorted(matched, sentences.offsets)
    )
    return pa.StructArray.from_arrays(
        [bags, _compute_context(sentences, has_toxic_term)], ["sentences", "context"]
    )


def _get_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return pc.list_parent_indices(lists).to_numpy()


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.bincount(group_ids, values, num_groups).astype(float)
