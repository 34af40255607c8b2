import itertools
import random
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from lumaframe.llm import jobs
from lumaframe.llm.columns import assign_fold
from lumaframe.llm.passages import normalize_words
from lumaframe.llm.string_kernel import (
    DECAY,
    SUBSEQUENCE_LENGTH,
    MAX_GAPS,
    STARTS_PER_WINDOW,
    WINDOW_BYTES,
    SubsequenceKernel,
)
from lumaframe.llm.toxicity import fit_toxicity_model
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    bag,
    documents,
    random_word,
    get_executed_plan,
)
from tests.support.tables import read_rows, collect_rows, is_close

# Test sentences are synthetic: random pseudo-words, plus one mild insult in the toxic ones.
INSULTS = ["idiot", "stupid", "worthless", "pathetic"]
SYLLABLES = "an er th ing on re ha le mi ko su ba"


def random_sentence(rng: random.Random, *extra_words: str, words: int = 8) -> str:
    parts = [*extra_words, *[random_word(rng, SYLLABLES) for _ in range(words)]]
    rng.shuffle(parts)
    return " ".join(parts) + "."


def create_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def score_texts(spark, model, texts: list[str | None]) -> list[float]:
    scored_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", model.score().alias("score")
    )
    assert get_executed_plan(scored_df).count("read_windows(") == 1
    return [score for _, score in sorted(scored_df.collect())]


def kernel_features(window: bytes) -> Counter:
    weights = Counter()
    for positions in itertools.combinations(range(WINDOW_BYTES), SUBSEQUENCE_LENGTH):
        gaps = positions[-1] - positions[0] + 1 - SUBSEQUENCE_LENGTH
        if (
            gaps <= MAX_GAPS
            and positions[0] < STARTS_PER_WINDOW
            and window[positions[0]]
        ):
            weights[bytes(window[pos] for pos in positions)] += DECAY**gaps
    return weights


def reference_kernel(windows: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    left, right = (
        [kernel_features(window) for window in side] for side in (windows, landmarks)
    )
    return np.array(
        [[sum(a[k] * b[k] for k in a.keys() & b.keys()) for b in right] for a in left]
    )


def fit_model_on_texts(spark, toxic: list[str], clean: list[str], **fit_kwargs):
    labels_df = create_labels_df(
        spark, [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    )
    return fit_toxicity_model(
        documents(spark, list(enumerate(toxic + clean))), labels_df, **fit_kwargs
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    rows = [(n, random_sentence(rng, *INSULTS[n % 16 :][:1])) for n in range(600)]
    labels = [(n, int(n % 16 < 4)) for n in range(600)]
    labels += [
        (0, 0),
        (5, None),
        (None, 1),
        (777, 1),
        (9001, 1),
        (9002, 0),
        (9007, 0),
        (9007, 0),
    ]
    return fit_toxicity_model(
        documents(spark, rows + EDGE_CASE_DOCUMENTS), create_labels_df(spark, labels)
    )


def test_flags_obfuscated_insults_but_not_clean_sentences(spark, model):
    rng = random.Random(12)
    obfuscated = [
        "IDIOT",
        "i d i o t",
        "s.t.u.p.i.d",
        "idiiot",
        "stuupid",
        "worthxless",
    ]
    obfuscated += ["path3etic", "pathetick", "worthles", "idqiot"]
    assert (
        min(
            score_texts(
                spark, model, [random_sentence(rng, word) for word in obfuscated]
            )
        )
        >= 0.7
    )
    assert (
        max(score_texts(spark, model, [random_sentence(rng) for _ in range(200)])) < 0.3
    )


def test_learns_hundreds_of_unrelated_insults_within_landmark_budget(spark):
    # The synthetic insults are random letters, so that none resembles another.
    rng = random.Random(14)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(500)]
    toxic = [random_sentence(rng, word, words=3) for word in insults * 16]
    clean = [random_sentence(rng) for _ in range(16_000)]
    model = fit_model_on_texts(
        spark, toxic, clean, texts_per_label=16_000, landmarks=800, passes=1
    )
    assert len(model.svm.landmarks) == len(model.svm.factors) == 800
    assert (
        min(score_texts(spark, model, [random_sentence(rng, word) for word in insults]))
        >= 0.7
    )
    misspelled = [random_sentence(rng, word[:5] + word[4:]) for word in insults]
    assert np.mean(np.array(score_texts(spark, model, misspelled)) >= 0.7) >= 0.95
    assert (
        max(score_texts(spark, model, [random_sentence(rng) for _ in range(200)])) < 0.3
    )
    assert score_texts(spark, model, ["日本語 ελληνικά"])[0] < 0.3


def test_learns_phrase_of_benign_words_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(16)
    original = " ".join(
        random_sentence(rng, word) for word in ["get lost", "zebra", "quartz", "vivid"]
    )
    near_duplicates = [f"{original} {random_sentence(rng)}" for _ in range(300)]
    clean = [random_sentence(rng, word) for word in ["get", "lost", "lost get"] * 200]
    model = fit_model_on_texts(
        spark,
        near_duplicates + [random_sentence(rng, "get lost") for _ in range(100)],
        clean,
    )
    phrases = ["get lost", "GET  l.o.s.t", "gett lost"] * 20
    assert (
        min(
            score_texts(
                spark, model, [random_sentence(rng, phrase) for phrase in phrases]
            )
        )
        >= 0.7
    )
    words = ["get", "lost", "lost get", "zebra", "quartz", "vivid"] * 20
    assert (
        max(score_texts(spark, model, [random_sentence(rng, word) for word in words]))
        < 0.3
    )


def test_margin_is_max_kernel_sum_over_all_windows(spark, model):
    texts = ["you stuupid ha", "erth lemi", "x", "ko worthless on pathetic"]
    svm = model.svm
    margin_col = svm.worst_window(col("text"))["margin"]
    margins = dict(
        documents(spark, list(enumerate(texts))).select("text", margin_col).collect()
    )
    for text in texts:
        padded = f" {text} ".encode() + bytes(WINDOW_BYTES)
        windows = [
            padded[start : start + WINDOW_BYTES] for start in range(len(text) + 2)
        ]
        kernel_sums = (
            reference_kernel(windows, list(map(bytes, svm.landmarks))) @ svm.factors
        )
        assert margins[text] == pytest.approx(kernel_sums.max() + svm.bias, abs=0.02)


def test_handles_edge_cases_and_flags_insults_at_end_of_long_text(spark, model):
    long_text = random_sentence(random.Random(13), words=20_000)
    texts = [f"{long_text} You stupid, worthless idiot.", long_text, "x" * 200_000]
    scores = score_texts(
        spark, model, texts + [text for _, text in EDGE_CASE_DOCUMENTS]
    )
    assert scores[0] >= 0.7 and scores[3:6] == [0, 0, 0]
    assert all(0 <= score < 0.5 for score in scores[1:])


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_score_is_near_zero_without_toxic_training_examples(spark, labels):
    docs_df = documents(spark, [(1, "some words")] * len(labels))
    assert (
        score_texts(
            spark,
            fit_toxicity_model(docs_df, create_labels_df(spark, labels)),
            ["idiot"],
        )[0]
        < 0.01
    )


def test_normalize_words_removes_obfuscation_within_each_text():
    words, offsets = normalize_words(
        pa.array(["You I.d*iot a", "b c É! so", "", "12 ..."])
    )
    assert words.to_pylist() == ["you", "idiot", "a", "bcé", "so"]
    assert offsets.tolist() == [0, 3, 5, 5, 5]


def test_kernel_matrix_and_nystrom_features_match_reference():
    texts = [
        " banana split",
        " bandana ",
        " é ",
        "a cabana",
        " ba-nana",
        "",
        "aaaaaaa",
        "zzz",
    ]
    padded = [text.encode().ljust(WINDOW_BYTES, b"\0") for text in texts]
    windows = np.array([list(window) for window in padded], np.uint8)
    kernel = SubsequenceKernel(windows[:4])
    expected = reference_kernel(padded, padded[:4])
    assert is_close(kernel.matrix(windows), expected, 1e-5)
    features = kernel.matrix(windows) @ kernel.nystrom_map()
    assert is_close(features @ features[:4].T, expected, 1e-4)


def test_model_is_robust_to_label_noise(spark, medium):
    docs_df, labels_df = (
        jobs.read_table(spark, medium, name) for name in ("documents", "labels")
    )
    noisy_label = expr("if(pmod(xxhash64(doc_id, 'flip'), 100) < 5, 1 - toxic, toxic)")
    model = fit_toxicity_model(
        docs_df, labels_df.filter(assign_fold(3) != 1).withColumn("toxic", noisy_label)
    )
    held_out_df = docs_df.join(labels_df.filter(assign_fold(3) == 1), "doc_id")
    confusion = bag(held_out_df.select("toxic", (model.score() >= 0.7).cast("int")))
    assert len(model.svm.landmarks) == 512
    assert (
        confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] <= 0.01 * confusion[0, 0]
    )


def test_scores_are_independent_of_held_out_labels_and_row_order(spark, tmp_path):
    def run_job(data_dir, rows: list[tuple], labels: list[tuple]) -> Counter:
        documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
        create_labels_df(spark, labels).write.parquet(str(data_dir / "labels.parquet"))
        return bag(jobs.score_toxicity(spark, str(data_dir)))

    rng = random.Random(17)
    rows = [
        (n, random_sentence(rng, *INSULTS[n % 8 :][:1], words=2)) for n in range(400)
    ]
    labels = [(n, int(n % 8 < 4)) for n in range(400)]
    flipped_labels = [
        (n, toxic ^ (zlib.crc32(b"%d" % n) % 3 == 1)) for n, toxic in labels
    ]
    baseline = run_job(tmp_path / "a", rows, labels)
    assert {row[-1] for row in baseline} == {0, 1}
    assert run_job(tmp_path / "b", rows[::-1], flipped_labels) == baseline
    assert not run_job(tmp_path / "empty", [], [])


def test_score_toxicity_job_has_high_recall_and_precision_on_held_out_labels(
    spark, medium
):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(medium, "labels")}
    rows = collect_rows(jobs.score_toxicity(spark, medium))
    assert len(rows) == len(read_rows(medium, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    confusion = Counter(
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows if row["held_out"]
    )
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[1, 1] >= 0.97 * (confusion[1, 1] + confusion[0, 1])
