import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from lumaframe.llm import jobs
from lumaframe.llm.language import (
    _one_vs_one_vote,
    one_vs_one_pairs,
    fit_language_model,
    ngram_features,
)
from lumaframe.llm.learning import sample_per_label, fit_svm
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    bag,
    documents,
    random_word,
)
from tests.support.tables import read_rows, collect_rows, is_close

# Synthetic languages with real language codes. Related languages differ in only two syllables.
SYLLABLES = {
    "da": "sk en ta vi hol by øj æg",
    "no": "sk en ta vi hol by øy kk",
    "sv": "sk en ta vi hol by ög äl",
    "es": "la de mi ro cas ión ñu",
    "pt": "la de mi ro cas ão nh",
    "xx": "жу ка ми 日 本",
}


def make_labelled_texts(
    rng: random.Random, texts_per_language: int, n_words: int
) -> list[tuple]:
    return [
        (n, " ".join(random_word(rng, SYLLABLES[lang]) for _ in range(n_words)), lang)
        for n, lang in enumerate(list(SYLLABLES) * texts_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_texts(random.Random(8), 60, 40) + [
        (*row, None) for row in EDGE_CASE_DOCUMENTS
    ]
    rows += [(1, None, "fi"), (2, "123", "fi"), (3, "words", "und"), *rows[:1] * 150]
    return fit_language_model(
        documents(spark, rows, "lang string"), texts_per_language=50
    )


def test_fits_one_classifier_per_pair_of_families_and_of_related_languages(model):
    expected = {
        "germanic": ["da", "no", "sv"],
        "romance": ["es", "pt"],
        "other": ["xx"],
    }
    assert model.families == expected
    assert len(model.weights) == len(one_vs_one_pairs(expected)) == 3 + 3 + 1


def test_distinguishes_related_languages_on_unseen_texts(spark, model):
    docs = documents(
        spark, make_labelled_texts(random.Random(9), 40, 12), "lang string"
    )
    rows = docs.select("lang", model.predict().alias("guess")).collect()
    assert np.mean([row.lang == row.guess.lang for row in rows]) >= 0.97
    assert all(row.lang in model.families[row.guess.family] for row in rows)
    assert all(0 <= row.guess.score <= 1 for row in rows)


def test_predict_handles_edge_cases_and_uses_end_of_long_text(spark, model):
    danish, spanish = (
        make_labelled_texts(random.Random(10), 1, 30_000)[n][1] for n in (0, 3)
    )
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "12 + 3 = 🙂"),
        (2, f"{danish} {spanish} {spanish} {spanish}"),
    ]
    result = documents(spark, rows).select("doc_id", model.predict()).collect()
    predictions = dict(result)
    assert len(result) == len(rows) and predictions[2].lang == "es"
    undetermined_ids = {
        doc_id
        for doc_id, prediction in predictions.items()
        if prediction == ("und", None, 0)
    }
    assert undetermined_ids == {1, 9001, 9002, 9003}


def test_ngram_features_are_independent_of_batching():
    texts = ["Ab, cd!", "", LONG_TEXT, "é", "ab 12 CD"]
    batch_features = ngram_features(pa.array(texts))
    assert np.array_equal(
        batch_features, [ngram_features(pa.array([text]))[0] for text in texts]
    )
    assert np.array_equal(batch_features[0], batch_features[4])
    assert is_close(
        np.linalg.norm(batch_features, axis=1), np.array([1, 0, 1, 1, 1]), 1e-4
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "text", "en")], "en")]
)
def test_fit_with_zero_or_one_language(spark, rows, expected):
    model = fit_language_model(documents(spark, rows, "lang string"))
    assert (
        documents(spark, [(1, "words")]).select(model.predict()).first()[0].lang
        == expected
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5_000).selectExpr("if(id < 7, 'rare', 'common') AS label", "id")
    sample = sample_per_label(df, "label", "id", 20)
    assert bag(sample, "label", "population") == {("rare", 7): 7, ("common", 4_993): 20}
    assert bag(sample) == bag(sample_per_label(df.repartition(3), "label", "id", 20))


def test_heavy_duplication_does_not_shrink_rare_language_sample(spark):
    lang_expr = "if(id < 20000, 'en', 'is')"
    text_expr = "if(id < 20030, string(id), 'copied')"
    df = spark.range(30_000).selectExpr(f"{lang_expr} AS lang", f"{text_expr} AS text")
    sample = sample_per_label(df, "lang", "text", 20)
    assert bag(sample, "lang", "population") == {("en", 20_000): 20, ("is", 10_000): 20}
    assert bag(sample, "text") == bag(
        sample_per_label(df.distinct(), "lang", "text", 20), "text"
    )


def test_svm_finds_maximum_margin():
    examples = [
        (slice(None), np.array(point)) for point in ([2.0, 0], [5.0, 1], [-2.0, 0])
    ]
    weights, bias = fit_svm(
        examples, np.array([1, 1, -1]), np.full(3, 10.0), 2, 500, 1e-9
    )
    assert is_close([*weights, bias], np.array([0.5, 0, 0]), 1e-6)


def test_job_is_accurate_on_held_out_documents(spark, small):
    languages = {row["doc_id"]: row["lang"] for row in read_rows(small, "documents")}
    rows = collect_rows(jobs.identify_languages(spark, small), "doc_id")
    assert [(row["doc_id"], row["held_out"]) for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id in sorted(languages)
    ]
    is_correct = [
        row["lang_pred"] == languages[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.98


def test_one_vs_one_vote_matches_brute_force_including_ties():
    pairs = list(itertools.combinations(range(4), 2))
    outcomes = list(itertools.product([-1.0, -0.5, 0.0, 0.5], repeat=len(pairs)))

    def reference_vote(margins: tuple) -> int:
        class_margins = [[] for _ in range(4)]
        for (first, second), margin in zip(pairs, margins):
            class_margins[first].append(margin)
            class_margins[second].append(-margin)
        return max(
            range(4),
            key=lambda n: (
                sum(m > 0 for m in class_margins[n]),
                min(class_margins[n]),
                -n,
            ),
        )

    assert _one_vs_one_vote(np.array(outcomes), 4)[0].tolist() == [
        *map(reference_vote, outcomes)
    ]


def test_job_ignores_held_out_labels_and_handles_empty_input(spark, tmp_path):
    def run_job(name: str, rows: list[tuple]):
        documents(spark, rows, "lang string").write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        return bag(jobs.identify_languages(spark, f"{tmp_path}/{name}"))

    rng = random.Random(21)
    syllables = {"en": "th ing er", "fr": "eau oi que"}
    languages = ["en", "fr"] * 30
    rows = [
        (n, random_word(rng, syllables[lang]), lang) for n, lang in enumerate(languages)
    ]
    relabelled_rows = [
        (n, text, lang if zlib.crc32(b"%d" % n) % 5 else "de") for n, text, lang in rows
    ]
    assert run_job("given", rows) == run_job("changed", relabelled_rows)
    assert not run_job("empty", [])
