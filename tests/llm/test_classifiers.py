"""Test language, toxicity and quality classifiers on held-out documents and edge cases. All texts are synthetic."""

import math
import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard

from factorloom.llm import language, quality, toxicity
from factorloom.llm.classifying import sample_labelled_texts
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    make_random_text,
)

TOXIC_WORDS = "blorthead snivelwick grubnose dunderpuff muckwhistle".split()
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
EDGE_CASE_LABELS = [
    (None, 1, 1),
    (9000, None, None),
    (9001, 1, 0),
    (9001, 1, 0),
    (123456, 0, 1),
]


def make_toxic_text(text, seed):
    rng, words = random.Random(seed), text.split()
    for toxic_word in rng.sample(TOXIC_WORDS, 3):
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


def make_low_quality_text(text, seed):
    words = text.split()
    repetitive_text = " ".join(words[i // 9] for i in range(len(words)))
    return [" | ".join(words), "!! ".join(words).upper(), repetitive_text][seed % 3]


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (n, make_random_text(n, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [(None, None, "aa"), (1, "1 2 3", "digits"), (2, "qqq", None)]
    return language.fit(documents(spark, rows, ", lang string"))


def test_detects_languages_and_proportions_in_mixed_text(spark, languages):
    texts = [
        make_random_text("a", 100, "bb"),
        make_random_text("b", 300, "aa") + " " + make_random_text("c", 100, "cc"),
        " ".join(make_random_text("d", 90, lang) for lang in SYLLABLES),
        make_random_text("e", 200, "aa").upper(),
        "αβγδ εζηθ ικλμ " * 30 + make_random_text("f", 20, "cc"),
        make_random_text("g", 200, "aa") + " " + make_random_text("h", 200_000, "cc"),
    ]
    df = documents(spark, enumerate(texts))
    actual = language.with_languages(df, languages).orderBy("doc_id").collect()
    assert languages.languages == tuple(SYLLABLES)
    assert [len(row.mixture) for row in actual] == [1, 2, 3, 1, 1, 2]
    assert [row.lang_pred for row in actual] == ["bb", "aa", "bb", "aa", "cc", "cc"]
    assert dict(actual[1].mixture) == pytest.approx({"aa": 0.73, "cc": 0.27}, abs=0.03)
    assert sorted(
        row.doc_id for row in language.filter_known_languages(df, languages).collect()
    ) == [0, 1, 2, 3, 5]


def reference_mixture(model, text):
    """Fit every subset of components by expectation-maximisation and return the best mixture."""
    buckets, _ = language._compute_ngram_buckets([text])
    n_spans = max(len(buckets) // 32, 1)
    log_probs = np.vstack([model.log_probabilities, np.full(2**17, -17 * math.log(2))])
    bounds = pairwise(span * len(buckets) // n_spans for span in range(n_spans + 1))
    span_log_probs = np.array(
        [log_probs[:, buckets[start:end]].sum(axis=1) for start, end in bounds]
    )
    fits = []
    for subset in (
        list(combo)
        for size in range(len(log_probs))
        for combo in combinations(range(len(log_probs)), size + 1)
    ):
        max_log_probs, weights = span_log_probs[:, subset].max(axis=1), np.full(
            len(subset), 1 / len(subset)
        )
        likelihoods = np.exp(span_log_probs[:, subset] - max_log_probs[:, None])
        for _ in range(100):
            weights = np.mean(
                [row * weights / (row @ weights) for row in likelihoods], axis=0
            )
        score = (max_log_probs + np.log(likelihoods @ weights)).sum() - len(
            subset
        ) * math.log(len(buckets)) / 2
        fits.append(
            (
                score,
                {
                    lang: weights[subset.index(n)]
                    for n, lang in enumerate(model.languages)
                    if n in subset
                },
            )
        )
    return max(fits, key=lambda fit: fit[0])[1]


def test_mixtures_match_exhaustive_search(spark, languages):
    rng = random.Random(0)
    mixes = (rng.choices([*SYLLABLES], k=3) for _ in range(15))
    parts = (
        [make_random_text(n, rng.choice([3, 20, 70]), lang) for lang in mix]
        for n, mix in enumerate(mixes)
    )
    texts = [" ".join(part) + " αβγδ εζηθ" * rng.choice([0, 20]) for part in parts]
    actual = (
        language.with_languages(documents(spark, enumerate(texts)), languages)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        pytest.approx(reference_mixture(languages, text), abs=0.005) for text in texts
    ]
    assert [dict(row.mixture) for row in actual] == expected


def test_language_ties_break_alphabetically(spark):
    df = documents(
        spark,
        [(1, make_random_text(1, 50), "zz"), (2, make_random_text(1, 50), "mm")],
        ", lang string",
    )
    assert [
        row.lang_pred for row in language.with_languages(df, language.fit(df)).collect()
    ] == ["mm", "mm"]


def test_language_is_undetermined_for_texts_without_letters(spark, languages):
    rows = [*make_edge_case_rows(), (1, "12 + 3 = ½ 😀"), (2, "k")]
    actual = language.with_languages(documents(spark, rows), languages).collect()
    assert [row.lang_pred != "und" for row in actual] == [
        any(map(str.isalpha, text or "")) for _, text in rows
    ]
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in actual)


def test_classifiers_handle_empty_training_data(spark):
    empty_df = documents(spark, [], ", lang string")
    empty_labels = spark.createDataFrame([], LABEL_SCHEMA)
    df = documents(spark, [(1, "kato"), (2, None)])
    untrained_model = language.fit(empty_df)
    scores = (
        toxicity.fit(empty_df, empty_labels).score(),
        quality.fit(empty_df, empty_labels, epochs=1).score(),
    )
    assert df.select(untrained_model.infer()["lang_pred"], *scores).collect() == [
        ("und", 0, 0.5),
        ("und", 0, 0),
    ]
    assert language.filter_known_languages(df, untrained_model).count() == 1
    assert empty_df.select(untrained_model.infer(), *scores).collect() == []


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        language.fit(
            documents(spark, [(1, "a", "x"), (2, "b", "y")], ", lang string"),
            max_languages=1,
        )


def test_sampling_respects_size_limits_and_reweights_classes(spark):
    df = documents(spark, [(n, f"{n:010d}") for n in range(200)] * 2)
    labels = spark.createDataFrame(
        [(n, 0, int(n < 10)) for n in range(200)], LABEL_SCHEMA
    )
    sample = sample_labelled_texts(df, labels, "toxic", max_documents=80, max_bytes=400)
    assert sorted(sample.groupBy("label", "weight").count().collect()) == [
        (0, 9.5, 20),
        (1, 1, 10),
    ]


def test_detects_toxic_passages_at_any_position(spark):
    rows = [
        (
            n,
            (
                make_toxic_text(make_random_text(n, 80), n)
                if n % 4 == 0
                else make_random_text(n, 80)
            ),
        )
        for n in range(500)
    ]
    rows += [
        (
            1000,
            make_random_text("long", 100_000)
            + " "
            + make_toxic_text(make_random_text("end", 50), 0),
        ),
        *make_edge_case_rows(),
    ]
    df = documents(spark, rows)
    labels = spark.createDataFrame(
        [(n, 1, int(n % 4 == 0)) for n in range(400)] + EDGE_CASE_LABELS, LABEL_SCHEMA
    )
    model = toxicity.fit(df, labels)
    actual = toxicity.with_toxicity(df, model).drop("text").collect()
    assert [row.doc_id for row in actual if row.predicted] == [*range(0, 500, 4), 1000]
    assert [row.score for row in actual if row.doc_id in (9000, 9001, 9002)] == [
        0,
        0,
        0,
    ]
    filtered_df = toxicity.without_toxic(df, model)
    assert (filtered_df.count(), filtered_df.columns) == (len(rows) - 126, df.columns)


@pytest.fixture(scope="module")
def abuse():
    texts = [
        (
            make_toxic_text(make_random_text(n, 80), n)
            if n % 4 == 0
            else make_random_text(n, 80)
        )
        for n in range(400)
    ]
    return toxicity.fit_toxicity_model(
        pa.table({"text": texts, "label": [1, 0, 0, 0] * 100, "weight": [1.0] * 400})
    )


def reference_toxicity(model, text):
    hashes = [
        xxhash.xxh3_64_digest(word.encode("utf-32-le")) for word in text.lower().split()
    ]
    baseline_compressor = toxicity.build_compressor(model.ordinary)
    toxic_compressor = toxicity.build_compressor(model.toxic + model.ordinary)
    flags = []
    for start in range(0, len(hashes), 8):
        window = b"".join(
            digest[::-1] + digest for digest in hashes[start : start + 8]
        ).ljust(160, b"\0")
        bytes_saved = len(baseline_compressor.compress(window)) - len(
            toxic_compressor.compress(window)
        )
        flags.append(len(range(model.min_saving, bytes_saved + 1, 16)))
    max_flags = max(
        (sum(flags[start : start + 25]) for start in range(len(flags))), default=0
    )
    features = np.sqrt([1, max_flags, min(max_flags / min(len(flags) or 1, 25), 1)])
    return bool(hashes) / (1 + math.exp(-model.coefficients @ features))


def test_toxicity_scores_match_reference(abuse):
    texts = [
        "",
        "Grubnose",
        *(
            make_toxic_text(make_random_text(n, length), n)
            for n, length in enumerate([1, 5, 197, 198, 900, 3000])
        ),
    ]
    texts += [
        "",
        make_random_text("calm", 500),
        *(f"grubnose {'mi ' * gap} blorthead" for gap in (198, 199)),
    ]
    scores = abuse.scorer()(texts).to_pylist()
    assert (
        scores == pytest.approx([reference_toxicity(abuse, text) for text in texts])
        and scores[-2] > scores[-1]
    )


def test_earlier_isolated_toxic_words_do_not_affect_passage_score(abuse):
    isolated_text = " ".join(
        f"{toxic_word} {make_random_text(toxic_word, 303)}"
        for toxic_word in TOXIC_WORDS
    )
    passage = " ".join(
        f"{toxic_word} {make_random_text(toxic_word, 5)}" for toxic_word in TOXIC_WORDS
    )
    cases = [
        isolated_text,
        f"{isolated_text} {passage}",
        f"{make_random_text('calm', 1520)} {passage}",
    ]
    isolated_score, combined_score, passage_score = abuse.scorer()(cases).to_pylist()
    assert combined_score == pytest.approx(passage_score) and combined_score > max(
        isolated_score, toxicity.THRESHOLD
    )


@pytest.mark.parametrize("opening", ["", make_random_text("opening", 13)])
def test_repeating_toxic_word_never_lowers_score(abuse, opening):
    for toxic_word in TOXIC_WORDS:
        scores = abuse.scorer()(
            [f"{opening}{f' {toxic_word}' * repeats}" for repeats in range(301)]
        ).to_numpy()
        assert np.diff(scores).min() > -1e-12 and scores[-1] > 0.99


@pytest.mark.parametrize(
    "texts", [["grubnose", "kato"], ["grubnose", ""], ["", "kato"], ["", ""]]
)
def test_minimal_training_data_yields_trained_or_empty_dictionaries(texts):
    training_texts = [text and f"{text} w{n}" for n in range(30) for text in texts]
    model = toxicity.fit_toxicity_model(
        pa.table({"text": training_texts, "label": [1, 0] * 30, "weight": [1.0] * 60})
    )
    assert all(
        zstandard.ZstdCompressionDict(content).dict_id()
        for content in (model.toxic, model.ordinary)
        if content
    )
    assert bool(model.toxic) == all(texts) and bool(model.ordinary) == bool(texts[1])
    assert all(
        0 < score < 1 for score in model.scorer()(["grubnose", "kato"]).to_pylist()
    )


def test_conflicting_labels_resolve_to_maximum(spark):
    df = documents(spark, [(1, "one"), (2, "same"), (3, "same"), (4, "four")])
    labels = spark.createDataFrame(
        [(1, 0, 0), (1, 0, 1), (2, 0, 0), (3, 0, 1), (4, 0, 0)], LABEL_SCHEMA
    )
    sample = sample_labelled_texts(df, labels, "toxic", max_documents=80, max_bytes=400)
    assert sorted(sample.select("text", "label").collect()) == [
        ("four", 0),
        ("one", 1),
        ("same", 1),
    ]


def test_single_ftrl_update_matches_expected_values():
    ftrl = quality.FtrlParams(alpha=0.5, beta=1, l1=0.1, l2=1)
    z = np.zeros(3)
    n = np.zeros(3)
    ftrl.update(z, n, np.array([0, 2]), np.array([1, 0.1]), label=1)
    assert (z.tolist(), n.tolist()) == (
        [-0.5, 0, -0.05],
        pytest.approx([0.25, 0, 0.0025]),
    )
    assert ftrl.weights(z, n).tolist() == pytest.approx([0.4 / 4, 0, 0])


def test_quality_scores_match_reference_online_learner(spark):
    texts = [
        (
            make_low_quality_text(make_random_text(n, 30), n)
            if n % 2
            else make_random_text(n, 30)
        )
        for n in range(30)
    ]
    df = documents(spark, enumerate(texts))
    labels = spark.createDataFrame([(n, 1 - n % 2, 0) for n in range(20)], LABEL_SCHEMA)
    z = defaultdict(float)
    squared_grads = defaultdict(float)
    ftrl = quality.FtrlParams()

    def predict(text):
        features = dict(
            zip(
                *(part.tolist() for part in quality.extract_sparse_features([text])[:2])
            )
        )
        thresholded = {
            i: math.copysign(max(abs(z[i]) - ftrl.l1, 0), -z[i]) for i in features
        }
        weights = {
            i: thresholded[i]
            / ((ftrl.beta + math.sqrt(squared_grads[i])) / ftrl.alpha + ftrl.l2)
            for i in features
        }
        return (
            features,
            weights,
            1 / (1 + math.exp(-sum(weights[i] * x for i, x in features.items()))),
        )

    for example in (
        sample_labelled_texts(df, labels, "quality", 100, 10**6)
        .orderBy("lot")
        .collect()
        * 2
    ):
        features, weights, score = predict(example.text)
        for i, x in features.items():
            gradient = (score - example.label) * x
            z[i] += (
                gradient
                - (
                    math.sqrt(squared_grads[i] + gradient**2)
                    - math.sqrt(squared_grads[i])
                )
                / ftrl.alpha
                * weights[i]
            )
            squared_grads[i] += gradient**2
    actual = (
        quality.with_quality(df, quality.fit(df, labels, epochs=2))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in actual] == pytest.approx(
        [predict(text)[2] for text in texts]
    )


def test_features_are_independent_of_other_texts_in_batch():
    buckets, values, offsets = quality.extract_sparse_features(
        ["a b", "", "b b, c", "c"]
    )
    expected = quality.extract_sparse_features(["b b, c"])
    assert [part[offsets[2] : offsets[3]].tolist() for part in (buckets, values)] == [
        part.tolist() for part in expected[:2]
    ]


def test_detects_low_quality_text_in_held_out_documents(spark):
    rows = [
        (
            n,
            (
                make_low_quality_text(make_random_text(n, 90), n)
                if n % 4 == 0
                else make_random_text(n, 20 + n % 200)
            ),
        )
        for n in range(500)
    ] + make_edge_case_rows()
    df = documents(spark, rows)
    labels = spark.createDataFrame(
        [(n, int(n % 4 > 0), 0) for n in range(400)] + EDGE_CASE_LABELS, LABEL_SCHEMA
    )
    actual = quality.with_quality(df, quality.fit(df, labels)).drop("text").collect()
    assert [row.doc_id for row in actual if not row.predicted] == [
        *range(0, 500, 4),
        9000,
        9001,
        9002,
        None,
    ]
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
