import random
import re
from collections import Counter

from herdbook.llm.quality_rules import judge_documents

SCHEMA = "doc_id long, text string, source string, key string, words int"


def measured_plainly(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    inside = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside), failed)


def test_counts_equal_a_plain_model(table):
    draw = random.Random(5)
    texts = [None, "", " \t\n ", "one", "a b c a b c", "a a a a", "a b c", "x" * 5000, "é|ü #x\nsame\nsame\n same",
             "1 2 3 " * 4000]
    texts += ["".join(draw.choice(["a", "b", "cc", "ü", "<"]) + draw.choice([" ", " ", "\n", "\x0b ", "\r\n"])
                      for _ in range(draw.randrange(120))) for _ in range(150)]
    rows = [(i, text, draw.choice(["a", "b", None]), "clash", 1) for i, text in enumerate(texts)]
    found = {r["doc_id"]: r for r in judge_documents(table(rows + rows[:3], SCHEMA)).collect()}
    for i, text in enumerate(texts):
        assert tuple(found[i])[1:7] == measured_plainly(text), repr(text)[:80]


def test_a_bad_host_takes_its_good_texts_along_but_a_small_one_does_not(table):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good, f"fine{i % 20}") for i in range(2000)]
    rows += [(5000 + i, "short" if i else good, "bad") for i in range(300)]
    rows += [(9000, good, "tiny"), (9001, "short", "tiny"), (9002, good, None)]
    kept = {r["doc_id"]: r["kept"] for r in judge_documents(table(rows, "doc_id long, text string, source string")).collect()}
    assert kept[0] and kept[9000] and kept[9002]
    assert not kept[5000] and not kept[9001]


def test_empty_table(table):
    assert judge_documents(table([], "doc_id long, text string, source string")).count() == 0
