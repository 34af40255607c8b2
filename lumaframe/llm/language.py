"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one voting among linear SVMs trained on hashed byte n-grams.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, posexplode, split

from lumaframe.batches import map_groups, to_arrow_array, to_ndarray
from lumaframe.llm.columns import text_or_empty
from lumaframe.llm.learning import sample_per_label, fit_svm, logistic
from lumaframe.llm.words import (
    ASCII_NON_LETTERS,
    sizes_to_offsets,
    offsets_to_segment_ids,
    apply_text_udf,
    to_utf8_buffer,
)
from lumaframe.runtime import get_total_cores, materialize, share_model

UNDETERMINED = "und"
# ISO 639-1 codes by language family. Unlisted languages are grouped under OTHER_FAMILY.
FAMILIES = {
    "baltic": ["lt", "lv"],
    "celtic": ["br", "cy", "ga", "gd"],
    "dravidian": ["kn", "ml", "ta", "te"],
    "germanic": [
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ],
    "indo-iranian": [
        "bn",
        "fa",
        "gu",
        "hi",
        "ku",
        "mr",
        "ne",
        "pa",
        "ps",
        "si",
        "tg",
        "ur",
    ],
    "malayo-polynesian": ["id", "jv", "mg", "mi", "ms", "su", "tl"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "semitic": ["am", "ar", "he", "mt", "ti"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "turkic": ["az", "kk", "ky", "tk", "tr", "tt", "ug", "uz"],
    "uralic": ["et", "fi", "hu"],
}
OTHER_FAMILY = "other"

HASH_BITS = 14
FEATURES = 1 << HASH_BITS
# Augment the training data with excerpts of these word counts so the SVMs handle short texts.
EXCERPT_WORDS = (3, 12)
# Maps a margin of 1, the SVM's target margin in training, to 98% confidence.
SCORE_SLOPE = 4.0

_MAX_NGRAM_BYTES = 4
_WINDOW_BYTES = 1 << 18
_CHUNK_ROWS = 64
_SPACE_BYTE = ord(" ")
_NON_LETTERS_TO_SPACE = bytes(
    _SPACE_BYTE if code in ASCII_NON_LETTERS else code for code in range(256)
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages by family, with one SVM for each pair in ``one_vs_one_pairs``.

    ``weights`` has one row per pair, with the bias in the last column.
    """

    families: dict[str, list[str]]
    weights: np.ndarray

    def predict(self, text: str = "text") -> Column:
        """Return a struct of ``lang``, ``family`` and ``score``, computed from the full text only.

        The score ranges from 0 to 1 and increases with the minimum pairwise margins of the
        predicted family and language. Null texts and texts without letters get ``und``, a null
        family and a score of 0, as does every text if the model has no languages. Tied votes are
        broken by the largest minimum margin, then by class order.
        """
        shared_model = share_model(SparkSession.active(), self, self.weights.nbytes)

        def identify(texts: pa.Array) -> dict:
            return shared_model.value.identify(texts)

        schema = "lang string, family string, score double"
        return apply_text_udf(identify, schema, text_or_empty(text), rows=_CHUNK_ROWS)

    def identify(self, texts: pa.Array) -> dict:
        lang = np.full(len(texts), UNDETERMINED, object)
        family = np.full(len(texts), None)
        score = np.zeros(len(texts))
        if self.families:
            margins = (
                ngram_features(texts) @ self.weights[:, :-1].T + self.weights[:, -1]
            )
            class_counts = [len(self.families), *map(len, self.families.values())]
            family_margins, *lang_margins = np.split(
                margins, np.cumsum([math.comb(n, 2) for n in class_counts]), 1
            )
            family_ids, family_confidence = _one_vs_one_vote(
                family_margins, len(self.families)
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            for family_id, (name, members) in enumerate(self.families.items()):
                rows = np.flatnonzero(has_letter & (family_ids == family_id))
                lang_ids, lang_confidence = _one_vs_one_vote(
                    lang_margins[family_id][rows], len(members)
                )
                lang[rows], family[rows] = np.array(members, object)[lang_ids], name
                score[rows] = family_confidence[rows] * lang_confidence
        labels = {
            "lang": pa.array(lang, pa.string()),
            "family": pa.array(family, pa.string()),
        }
        return labels | {"score": score}


def fit_language_model(
    examples: DataFrame,
    texts_per_language: int = 1_000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using up to ``texts_per_language`` distinct texts per language.

    Each SVM is fitted within a single task, on at most that many texts per class. Rows with a null
    or ``und`` language, or with no letters in the text, are skipped, and duplicates count once.
    Other columns are ignored. If there are no usable rows, the model has no languages.
    """
    spark = examples.sparkSession
    texts = examples.select(col("lang").cast("string"), text_or_empty().alias("text"))
    valid_df = texts.filter((col("lang") != UNDETERMINED) & has_letter())
    sample_df = sample_per_label(
        valid_df, "lang", "text", texts_per_language
    ).repartition(get_total_cores(spark))
    words = split("text", r"\s+")
    midpoint = (F.size(words) / 2 + 1).cast("int")
    variants = array(
        "text", *[array_join(F.slice(words, midpoint, n), " ") for n in EXCERPT_WORDS]
    )
    variants = sample_df.select(
        "lang", "rank", posexplode(variants).alias("form", "text")
    )
    sparse_schema = "places array<int>, values array<float>"
    features = apply_text_udf(
        _sparse_features, sparse_schema, col("text"), rows=_CHUNK_ROWS
    ).alias("features")
    features_df = materialize(
        variants.filter(has_letter()).select("lang", "rank", "form", features)
    )

    family_by_lang = {
        lang: name for name, members in families.items() for lang in members
    }
    langs_by_family: dict[str, list[str]] = {}
    for (lang,) in sorted(features_df.select("lang").distinct().collect()):
        langs_by_family.setdefault(family_by_lang.get(lang, OTHER_FAMILY), []).append(
            lang
        )
    pair_labels = [
        dict(
            contest=pair_id,
            lang=lang,
            sign=sign,
            quota=math.ceil(texts_per_language / len(class_langs)),
        )
        for pair_id, pair in enumerate(one_vs_one_pairs(langs_by_family))
        for sign, class_langs in zip((1, -1), pair)
        for lang in class_langs
    ]
    if not pair_labels:
        return LanguageModel(langs_by_family, np.zeros((0, FEATURES + 1), np.float32))
    pair_labels = spark.createDataFrame(pa.Table.from_pylist(pair_labels))
    training_df = features_df.join(pair_labels, "lang").filter("rank <= quota")
    by_pair = training_df.repartition(get_total_cores(spark), "contest").groupBy(
        "contest"
    )
    fitted_df = map_groups(by_pair, _fit_contest, "contest bigint, svm array<float>")
    svms = fitted_df.toArrow().sort_by("contest")["svm"]
    return LanguageModel(langs_by_family, to_ndarray(svms, [FEATURES + 1]))


def has_letter(text: str = "text") -> Column:
    return text_or_empty(text).rlike(r"\p{L}")


def one_vs_one_pairs(
    families: dict[str, list[str]],
) -> list[tuple[list[str], list[str]]]:
    """Return each SVM's positive and negative languages: family pairs, then within-family pairs."""
    pairs = list(itertools.combinations(families.values(), 2))
    for members in families.values():
        pairs += itertools.combinations([[lang] for lang in members], 2)
    return pairs


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its relative hashed 1- to 4-gram counts.

    Case is ignored. ASCII digits, punctuation and whitespace are word boundaries, which n-grams
    never cross.
    """
    lowered = pc.utf8_lower(texts).cast(pa.string())
    data, offsets = to_utf8_buffer(
        pc.binary_join_element_wise(lowered, " " * _MAX_NGRAM_BYTES, "")
    )
    stream = np.frombuffer(
        b" " * _MAX_NGRAM_BYTES + data.tobytes().translate(_NON_LETTERS_TO_SPACE),
        np.uint8,
    )
    counts = np.zeros(len(texts) * FEATURES, np.float32)
    for start in range(0, len(data), _WINDOW_BYTES):
        stop = min(start + _WINDOW_BYTES, len(data))
        # Pack the four bytes ending at each position (big-endian), truncated at the previous space.
        ngrams = np.zeros(stop - start, np.uint32)
        for lag in range(1, _MAX_NGRAM_BYTES + 1):
            ngrams[ngrams & 0xFF == _SPACE_BYTE] = _SPACE_BYTE
            ngrams = ngrams << 8 | stream[start + lag : stop + lag]
        is_valid = ngrams & 0xFFFF != (_SPACE_BYTE << 8 | _SPACE_BYTE)
        ngrams = ngrams[is_valid]
        row_offsets = (
            offsets_to_segment_ids(np.clip(offsets, start, stop))[is_valid] * FEATURES
        )
        for size in range(1, _MAX_NGRAM_BYTES + 1):
            buckets = (ngrams & (256**size - 1)) * _HASH_MULTIPLIER >> (32 - HASH_BITS)
            counts += np.bincount(row_offsets + buckets, minlength=len(counts))
    counts = counts.reshape(len(texts), FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _sparse_features(texts: pa.Array) -> dict:
    features = ngram_features(texts)
    rows, indices = np.nonzero(features)
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts))).astype(np.int32)
    return {
        "places": pa.ListArray.from_arrays(offsets, indices.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, features[rows, indices]),
    }


def _fit_contest(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by(
        [(name, "ascending") for name in ("lang", "rank", "form")]
    )
    examples = [
        (row["places"].values.to_numpy(), row["values"].values.to_numpy())
        for row in entries["features"]
    ]
    labels = entries["sign"].to_numpy()
    # Balance the classes so both have the same total weight regardless of their size.
    costs = len(labels) / np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0))
    svm = np.append(*fit_svm(examples, labels, costs, FEATURES)).astype(np.float32)
    return pa.table(
        {"contest": entries["contest"][:1], "svm": to_arrow_array(svm[None])}
    )


def _one_vs_one_vote(
    margins: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class with the most votes and its confidence for each row.

    Confidence is derived from the class's minimum pairwise margin and also breaks ties.
    """
    pairwise_margins = np.full((len(margins), n_classes, n_classes), np.inf)
    i, j = np.triu_indices(n_classes, 1)
    pairwise_margins[:, i, j], pairwise_margins[:, j, i] = margins, -margins
    confidence = logistic(SCORE_SLOPE * pairwise_margins.min(axis=2))
    predictions = np.argmax(
        np.sum(pairwise_margins > 0, axis=2) + confidence / 2, axis=1
    )
    return predictions, confidence[np.arange(len(predictions)), predictions]
