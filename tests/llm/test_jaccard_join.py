import random
import re

from herdbook.llm.jaccard_join import group_similar


def shingles(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def grouped_plainly(rows):
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def near_copies(draw, base, count, most):
    for _ in range(count):
        words = base.copy()
        for _ in range(draw.randrange(most + 1)):
            at = draw.randrange(len(words))
            words[at:at + draw.randrange(2)] = [f"new{draw.randrange(10**6)}"]
        yield " ".join(words)


def test_groups_equal_those_of_all_pairs(table):
    draw = random.Random(3)
    texts = [None, "", "  \n", "Hello", "hello", "a b c", "A  b\tc", "a b c d e", "x " * 3000, "x " * 9]
    for size, count, most in ((150, 60, 6), (60, 40, 3), (40, 30, 4), (400, 30, 14), (12, 30, 1)):
        base = [f"w{draw.randrange(400)}" for _ in range(size)]
        texts += near_copies(draw, base, count, most)
        chain = base
        for _ in range(12):  # each a copy of the last, so the ends are linked only through the others
            texts.append(" ".join(chain := next(near_copies(draw, chain, 1, 3)).split()))
    shared = [f"s{i}" for i in range(60)]
    texts += [" ".join(shared + [f"u{draw.randrange(10**6)}" for _ in range(draw.randrange(60))]) for _ in range(40)]
    draw.shuffle(texts)
    rows = [(i * 3, text) for i, text in enumerate(texts)]
    found = group_similar(table([(*r, "x", b"") for r in rows], "doc_id long, text string, hash string, set_id binary"))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == grouped_plainly(rows)


def test_repeated_keys_and_empty_tables(table):
    text = " ".join(f"w{i}" for i in range(40))
    rows = table([(5, text), (5, text), (5, "other words"), (7, text + " more"), (None, text)], "doc_id long, text string")
    found = sorted((r[1], r[2]) for r in group_similar(rows).collect())
    assert found == [(1, 5), (36, 5), (36, 5), (36, 5), (37, 5)]
    assert group_similar(table([], "doc_id long, text string")).count() == 0
