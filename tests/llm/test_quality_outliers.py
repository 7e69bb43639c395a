"""Text statistics against a plain count, and outliers put into made-up texts."""

import collections
import re

import numpy as np
import pytest

from orderlens.llm.quality_outliers import TOLERANCE, distances, judge_quality, minimum_covariance, text_statistics

RNG = np.random.default_rng(11)
VOCABULARY = ["".join(RNG.choice(list("abcdefghij"), int(n))) for n in RNG.integers(3, 9, 600)]


def words(n):
    return " ".join(RNG.choice(VOCABULARY, n))


@pytest.mark.parametrize("text", [
    "", " \n\t ", "one", "a a a a", "a b c d a b c", "é b c x é b c x", "x\n\nx\n \n \nx \nx", "#|#\n#|#\nok <b>&%$*</b>",
    "\r\n".join(["p q r"] * 4), words(3000) + "\n" + "a\x0bb\x0cc \x1c a\x0bb\x0cc",
])
def test_statistics_equal_a_plain_count(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    times = collections.Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    assert text_statistics(text) == (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
                                     len(lines) - len(set(lines)), len(inside))


def test_centre_is_that_of_the_majority():
    good = RNG.normal(size=(600, 5)) * 2 * TOLERANCE + [1.6, 6, 0, 0, 1]
    bad = RNG.normal(size=(400, 5)) * TOLERANCE + [3.5, 6, 3, 0, 1]
    points = np.vstack([good, bad])
    centre, scatter = minimum_covariance(points, np.ones(1000))
    assert (np.abs(centre - good.mean(0)) < TOLERANCE).all()
    far = distances(points, centre, scatter + np.diag(TOLERANCE**2)) > 26
    assert far[:600].mean() < 0.02 and far[600:].all()
    twice = minimum_covariance(points[::-1], np.full(1000, 2.0))
    assert np.allclose(twice[0], centre) and np.allclose(twice[1], scatter)


def test_unusual_documents_are_rejected(spark):
    symbols = lambda n: " ".join(w + "$$$" for w in words(n).split())
    texts = [symbols(80) if i % 9 == 4 else words(int(n)) for i, n in enumerate(RNG.integers(60, 400, 900))]
    rows = [(i, t, "en" if i % 3 else None, "hot" if i % 2 else f"s{i % 14}", 1.0) for i, t in enumerate(texts)]
    odd = [(None, words(90), "en", None, 0.0), (1000, None, "en", "hot", 0.0), (1001, "", None, None, 0.0), (1002, words(49), "en", "hot", 0.0),
           (1003, "a b c " * 40, "en", "hot", 0.0), (1004, words(70), "xx", "alone", 0.0), (1004, symbols(70), "en", "alone", 0.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string, distance double").repartition(3)
    got = judge_quality(docs).collect()
    assert len(got) == len(rows) + len(odd)
    kept = collections.defaultdict(list)
    for r in got:
        kept[r["doc_id"]].append(r["kept"])
    assert not any(kept[i][0] for i in range(900) if i % 9 == 4)
    assert np.mean([kept[i][0] for i in range(900) if i % 9 != 4]) > 0.99
    assert kept[None] == [True] and sorted(kept[1004]) == [False, True]
    assert {r["doc_id"] for r in got if r["base_failed"]} == {1000, 1001, 1002, 1003}
    assert judge_quality(docs.where("doc_id < 0")).count() == 0
