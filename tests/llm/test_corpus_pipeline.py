"""Stages of the corpus pipeline on small tables made up for the test."""

import random

import numpy as np
import pytest

import corpus_pipeline
from herdbook.llm import jobs
from herdbook.llm.sentencepiece_spans import sentencepiece
from herdbook.llm.tables import stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def tables(table, scratch_dir):
    """Writes documents and labels as a folder of tables."""
    def write(docs, labels):
        rows = [(i, text, "en", source, None if text is None else len(text)) for i, text, source in docs]
        table(rows, DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
        table(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
        return scratch_dir
    return write


def prose(draw, lines=6):
    return "\n".join(" ".join("".join(draw.choices("abcdeilnorst", k=5)) for _ in range(12)) + "." for _ in range(lines))


def loud(text):
    return "\n".join(line.upper() + " $$$ | ###" for line in text.split("\n"))


def test_rejected_documents_go(spark, tables):
    draw = random.Random(1)
    texts = [prose(draw) for _ in range(120)]
    docs = [(i, text if i % 3 else loud(text), "s") for i, text in enumerate(texts)] + [(500, None, None), (501, "", "s"), (None, texts[1], "s")]
    folder = tables([*docs, docs[1]], [(i, int(i % 3 > 0), 0) for i in range(120)])
    kept = corpus_pipeline.keep_good(spark, jobs.read_table(spark, folder, "documents"), folder)
    assert kept.columns == [part.split()[0] for part in DOCS.split(", ")]
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == sorted([-1, 1, *(i for i in range(120) if i % 3)])


def test_later_copies_of_passages_are_cut(spark, table):
    draw = random.Random(2)
    passage, own = prose(draw), [prose(draw, 2) + end for end in "1234"]
    rows = [(3, own[0] + passage), (1, passage + own[1]), (2, passage), (None, own[2] + passage), (4, own[3]), (5, None), (6, " ")]
    docs = table([(i, t, "en", "s", 0) for i, t in rows], DOCS)
    cut = {r["doc_id"]: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert {i: r["text"] for i, r in cut.items()} == {1: passage + own[1], 3: own[0], None: own[2], 4: own[3], 5: None}
    assert all(r["n_chars"] == (len(r["text"]) if r["text"] else None) for r in cut.values())


def test_sources_are_tempered(spark, table):
    docs = table([(i, f"text {i}", "en", "big" if i % 16 else None, 6) for i in range(8000)], DOCS)
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    shares = {r["source"]: r["count"] / 8000 for r in mixed.groupBy("source").count().collect()}
    assert abs(shares["big"] - 15**0.5 / (15**0.5 + 1)) < 0.03 and abs(shares[None] - 1 / (15**0.5 + 1)) < 0.03


def test_whole_pipeline_from_raw_documents_to_tokens(spark, tables):
    draw = random.Random(3)
    texts = [prose(draw) for _ in range(90)]
    docs = [(i, text if i % 3 else loud(text), "s") for i, text in enumerate(texts)]
    docs += [(200 + i, texts[i] + " more", "s") for i in range(90) if i % 3]
    folder = tables(docs, [(i, int(i % 3 > 0), 0) for i in range(90)])
    library = sentencepiece.SentencePieceProcessor(model_file=jobs.piece_model())
    found = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in found} <= {i for i in range(90) if i % 3} and len(found) > 30
    for row in found:
        ids = np.frombuffer(row["token_ids"], "<u4").tolist()
        assert ids == library.encode(texts[row["doc_id"]], add_bos=True, add_eos=True)


@pytest.mark.parametrize("docs", [[], [(1, "A few words.", "s"), (2, "Other words.", None)]])
def test_nothing_is_dropped_for_want_of_labels(spark, tables, docs):
    found = corpus_pipeline.STAGES[0][1](spark, jobs.read_table(spark, folder := tables(docs, []), "documents"), folder)
    assert found.count() == len(docs)
    if not docs:
        assert corpus_pipeline.run(spark, folder).count() == 0


def test_one_row_of_each_group_of_near_copies_stays(spark, table):
    first, second, third = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(1, first), (5, first + " more"), (5, second),      # one id with two texts, one of them a near copy
            (7, third), (7, third), (None, third + " more"),    # a repeated row, and a copy without an id
            (None, "no id " * 9), (None, "no id " * 9), (9, "alone")]
    docs = stored(table([(*r, "s") for r in rows], "doc_id long, text string, source string").repartition(3), "documents")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in kept.collect())) == [
        (0, "no id " * 9), (1, first), (5, second), (7, third), (9, "alone")]
