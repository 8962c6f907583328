"""Ranked search on texts made up for the test, against a plain version of its formula."""

import math
import random
import re
from collections import Counter

import numpy as np

from herdbook.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked_plainly(docs, items, count):
    docs = [(key, Counter(terms_of(text))) for key, text in docs]
    docs = [(key, counts, counts.total()) for key, counts in docs if counts]
    total = sum(n for _, _, n in docs)
    holding = Counter(t for _, counts, _ in docs for t in counts)
    found = []
    for item, text in items:
        scores = []
        for key, counts, n in docs:
            m, score = 100 - 25 + 25 * n * len(docs) // total, 0
            for t in terms_of(text):
                w = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holding[t] + 1)))
                score += w * (1000000000 * counts[t] // (1000 * counts[t] + 12 * m))
            if score > 0 and key is not None:
                scores.append((-score, key))
        found += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:count], 1)]
    return sorted(found, key=str)


def test_ranking_equals_the_formula(table, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 9)
    monkeypatch.setattr(lexical_search, "CELLS", 3000)
    monkeypatch.setattr(lexical_search, "SLICE", 10)
    draw = random.Random(2)
    words = ["the", "The", "Élan", "élan", "x9", "a-b", "_", "of it", "\x7f", "\x00", "né"] + [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(words[min(int(draw.expovariate(0.08)), len(words) - 1)] for _ in range(n))
    docs = [(i, text(draw.choice((0, 3, 20, 200)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "--- !"), (None, text(40)), (7, docs[7][1]), (300, docs[3][1]), (301, docs[3][1])]
    common = text(12)
    items = [(i, common + " " + text(draw.randrange(12))) for i in range(25)] + [(90, None), (91, "unseen"), (None, "the w1")]
    found = lexical_search.search(table([(*d, "x") for d in docs], "doc_id long, text string, n string"),
                                  table([(*i, 1) for i in [*items, items[0]]], "item_id long, text string, rank int"), count=6)
    assert sorted((tuple(r) for r in found.collect()), key=str) == ranked_plainly(docs, items, 6)


def test_shared_sums_are_made_once_and_add_up():
    draw = random.Random(4)
    queries = [sorted({*range(8), *draw.sample(range(8, 60), draw.randrange(12))}) for _ in range(40)] + [[], [3]]
    sums, rewritten = lexical_search.share_sums(queries, 60)
    parts = [[n] for n in range(60)]
    for left, right in sums:
        parts.append(parts[left] + parts[right])
    assert [sorted(x for node in query for x in parts[node]) for query in rewritten] == queries
    assert len(sums) + sum(map(len, rewritten)) < 0.6 * sum(map(len, queries))


def test_no_documents_or_queries(table):
    docs, items = table([(1, "a b")], "doc_id long, text string"), table([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert np.array_equal(lexical_search.TERM_BYTES[65:67], b"ab")
