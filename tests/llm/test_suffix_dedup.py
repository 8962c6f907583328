import random
from collections import defaultdict

import pytest

from herdbook.llm import suffix_dedup


def removed_plainly(rows, length, keep_first):
    places = defaultdict(list)
    for at, (key, text) in enumerate(rows):
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            places[data[i:i + length]].append((key, i, at))
    gone = [set() for _ in rows]
    for found in places.values():
        if len(found) > 1:
            for _, i, at in sorted(found)[keep_first:]:
                gone[at].update(range(i, i + length))
    return [bytes(b for i, b in enumerate((text or "").encode()) if i not in gone[at]) for at, (_, text) in enumerate(rows)]


def made_up_texts(draw):
    letters = "abcdé ü\n"
    fresh = lambda n: "".join(draw.choice(letters) for _ in range(n))
    shared = [fresh(n) for n in (39, 40, 41, 60, 150, 300)]
    texts = [None, "", "a" * 500, "ab" * 90, "ab" * 20, fresh(39)]
    for _ in range(120):
        parts = [draw.choice(shared) if draw.random() < 0.4 else fresh(draw.randrange(80)) for _ in range(4)]
        texts.append("".join(parts))
    texts += [t[:k] + "x" + t[k:] for t in texts[-20:] for k in (len(t) // 2,)]
    near = fresh(200)
    texts += [near[:k] + fresh(1) + near[k + 1:] for k in range(0, 200, 3)]
    return [(i, t) for i, t in enumerate(texts + texts[10:14])]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("group", [10_000, 3])
def test_remaining_bytes_equal_a_plain_model(table, monkeypatch, keep_first, group):
    monkeypatch.setattr(suffix_dedup, "GROUP_STRETCHES", group)
    rows = made_up_texts(random.Random(group))
    docs = table([(*r, "clash") for r in rows], "doc_id long, text string, version string")
    found = suffix_dedup.remove_repeats(docs, length=40, keep_first=keep_first)
    kept = {r["doc_id"]: bytes(r["kept_bytes"]) for r in found.collect()}
    assert [kept[i] for i, _ in rows] == removed_plainly(rows, 40, keep_first)
    texts = {r["doc_id"]: r["text"] for r in suffix_dedup.kept_text(found).collect()}
    assert all((texts[i] or "") == kept[i].decode(errors="ignore") for i, _ in rows)


def test_repeated_keys_and_empty_tables(table):
    text = "".join(chr(97 + i * i % 23) for i in range(90))
    docs = table([(1, text), (1, text), (1, "other"), (None, text)], "doc_id long, text string")
    found = suffix_dedup.remove_repeats(docs, length=40, keep_first=False).collect()
    assert sorted(len(r["kept_bytes"]) for r in found) == [0, 0, 0, 5]
    found = suffix_dedup.remove_repeats(docs, length=40).collect()
    assert sorted((r["doc_id"] or 0, len(r["kept_bytes"])) for r in found) == [(0, 0), (1, 5), (1, 23), (1, 23)]
    assert suffix_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_texts_that_share_a_key_are_told_apart(table):
    draw = random.Random(9)
    shared = "".join(draw.choice("abcdefgh") for _ in range(60))
    rows = [(1, f"{i} " * 30 + shared * (i % 2) + f" {i * 7}" * 20) for i in range(1500)]
    found = suffix_dedup.remove_repeats(table(rows, "doc_id long, text string"), length=50, keep_first=False).collect()
    kept = dict(zip([t for _, t in rows], removed_plainly([(i, t) for i, (_, t) in enumerate(rows)], 50, False), strict=True))
    assert {r["text"]: bytes(r["kept_bytes"]) for r in found} == kept


def test_thousands_of_near_copies(table, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "GROUP_STRETCHES", 500)
    draw = random.Random(6)
    base = [f"{draw.randrange(10**5)}" for _ in range(60)]
    rows = []
    for i in range(4000):
        words = base.copy()
        for _ in range(draw.randrange(4)):
            words[draw.randrange(60)] = f"{draw.randrange(10**5)}"
        rows.append((i, " ".join(words)))
    found = suffix_dedup.remove_repeats(table(rows, "doc_id long, text string").repartition(4), length=100).collect()
    assert [bytes(r["kept_bytes"]) for r in sorted(found)] == removed_plainly(rows, 100, True)
