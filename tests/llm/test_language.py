"""The word-level field against sums over all labellings, and its accuracy on held-out and mixed texts."""

import itertools
import random

import numpy as np
import pyarrow as pa

from tickerframe.llm import language

SYLLABLES = {"aa": ["ka", "lo", "mi", "ra"], "bb": ["sch", "ung", "ein", "ber"], "cc": ["zh", "qi", "xu", "ng"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(2, 5))) for _ in range(words))


def trained(rng):
    labels = [lang for lang in SYLLABLES for _ in range(20)]
    return language.train([text(rng, lang, 40) for lang in labels], labels, steps=60)


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(4)
    scores, moves = rng.normal(size=(4, 1, 3)), rng.normal(size=(3, 3))
    weight, share, pairs = 0.0, np.zeros((4, 3)), np.zeros((3, 3))
    for labels in itertools.product(range(3), repeat=4):
        w = np.exp(sum(scores[t, 0, k] for t, k in enumerate(labels)) + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
        weight += w
        share[np.arange(4), labels] += w
        for a, b in zip(labels, labels[1:]):
            pairs[a, b] += w
    got, expected = language.marginals(scores, moves)
    assert np.allclose(got[:, 0], share / weight) and np.allclose(expected, pairs / weight)


def test_words_of_mixed_lines_match_the_batched_recursion():
    rng = random.Random(1)
    model = trained(rng)
    lines = [text(rng, "aa", 6) + " " + text(rng, "bb", 7), text(rng, "cc", 3)]
    chances, first = language._line_marginals(model, pa.array(["\n".join(lines), None, lines[1]]))
    assert first.tolist() == [0, 16, 16, 19]
    assert chances[:6].argmax(axis=1).tolist() == [0] * 6 and chances[6:13].argmax(axis=1).tolist() == [1] * 7
    known = language.word_features(pa.array([lines[0]]))
    alone, _ = language.marginals(known.sums(model.weights).T[:, None].astype(float), model.transitions.astype(float))
    assert np.allclose(chances[:13], alone[:, 0], atol=1e-5) and np.allclose(chances[13:16], chances[16:])


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, lang, 30), lang, "x") for i, lang in enumerate(list(SYLLABLES) * 40)]
    rows += [(500, None, "aa", "x"), (501, "", None, "x"), (502, "12 --- 7 x² ½ Ⅷ".replace("x", ""), "bb", "x"), (None, "kalo", None, "x"), (503, "kalo " * 30_000, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = language.fit_language_model(frame, frame.doc_id < 60)
    got = {r.doc_id: r for r in language.identify_languages(frame, model).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].lang_pred == got[i].lang for i in range(60, 120)) >= 57
    assert [got[i].lang_pred for i in (500, 501, 502, 503)] == ["und", "und", "und", "aa"]
    none = language.fit_language_model(frame.where("false"))
    assert {r.lang_pred for r in language.identify_languages(frame, none).collect()} == {"und"}
    assert language.identify_languages(frame.where("false"), model).collect() == []
