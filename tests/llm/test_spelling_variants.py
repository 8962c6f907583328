"""Spelling variants on words made up for the test, against comparing all pairs."""

import random

import numpy as np
import pytest

from herdbook.llm import spelling_variants


def are_near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i:] == b[i + 1:] or (len(a) == len(b) and a[i + 1:] == b[i + 1:])


def made_up_words(draw, count):
    words = {"a" * n for n in range(7, 40)} | {"ab" * n for n in range(4, 9)} | {"aaaaaba", "aaaabaa", "baaaaaa", "étéétéé"}
    while len(words) < count:
        word = "".join(draw.choice("abé") for _ in range(draw.randrange(7, 12)))
        at = draw.randrange(len(word))
        words |= {word, word[:at] + word[at + 1:] + "é", word[:at] + draw.choice("abÿ") + word[at:]}
    return sorted(w for w in words if len(w) >= 7)


@pytest.mark.parametrize("crowd", [20_000, 30])
def test_near_words_equal_those_of_all_pairs(table, monkeypatch, crowd):
    monkeypatch.setattr(spelling_variants, "GROUP_WORDS", crowd)
    monkeypatch.setattr(spelling_variants, "GROUP_CHARACTERS", 4000)
    draw = random.Random(crowd)
    counts = {w: int(draw.paretovariate(0.4)) + 2 for w in made_up_words(draw, 700)}
    near = {w: [v for v in counts if are_near(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    words = table([(w, n, "x") for w, n in counts.items()] + [(None, 5, "x")], "word string, n long, near string")
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants.group_variants(words).collect()}
    assert found == {w: (forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}
    assert sum(root(w) != forms[w] for w in counts if forms[w]) > 1


def test_suffix_order_is_that_of_sorted_suffixes():
    draw = np.random.default_rng(3)
    for size in (1, 2, 30, 500):
        text = np.append(draw.integers(0, 3, size), 3)
        assert spelling_variants.suffix_order(text).tolist() == sorted(range(size + 1), key=lambda i: text[i:].tolist())


def test_words_are_counted_in_whole_texts(table, monkeypatch):
    monkeypatch.setattr(spelling_variants, "HELD_WORDS", 1)
    long = "z" * 3000
    docs = table([("Élan-Vital ÉLANVITAL Élanvital élanvital", 1), (None, 2), ("", 3), (f"{long} {long.upper()}x{long}7abcdefg", 4),
                  ("ABCDEFG abcdef ab漢cdefg", 5), (long, 6)], "text string, word int")
    found = {r["word"]: r["n"] for r in spelling_variants.count_words(docs).collect()}
    assert found == {"Élanvital": 2, "abcdefg": 2, long: 2}
    assert spelling_variants.group_variants(spelling_variants.count_words(docs.limit(0))).count() == 0
