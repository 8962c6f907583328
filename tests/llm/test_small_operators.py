"""Operators on small tables made up for the test, with nulls, repeats and clashing columns."""

import gzip
import hashlib
import math
import os
import time
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from herdbook.llm import hamming_index, mixing, quality_classifier, sentencepiece_spans, sharding, url_filters, warc

DOCS = "doc_id long, text string, source string, score string, shard string, copy_no string, key string"


def docs(table, rows):
    return table([(*r, "a", "b", "c", "d") for r in rows], DOCS)


def test_poisson_steps_invert_the_distribution():
    for mean in (0.0, 0.3, 4.0, 2000.0):
        first, steps = mixing.poisson_steps(mean)
        draws = first + np.searchsorted(steps, (np.arange(20000) + 0.5) / 20000)
        assert abs(draws.mean() - mean) <= 0.01 * mean and abs(draws.var() - mean) <= 0.05 * mean


def test_mixing_reaches_the_weights(table):
    rows = [(i, "x", "big" if i % 10 else "small") for i in range(20000)] + [(None, None, None)]
    mixed = mixing.mix_sources(docs(table, rows), {"big": 1, "small": 1}, epochs=1.0)
    shares = Counter(r["source"] for r in mixed.select("source").collect())
    assert set(shares) == {"big", "small"} and all(abs(n - 10000) < 400 for n in shares.values())
    assert mixed.columns == docs(table, rows).columns
    everything = mixing.mix_sources(docs(table, [(1, "x", None)] * 50), epochs=3.0).collect()
    assert len(everything) % 50 == 0
    assert mixing.mix_sources(docs(table, [])).count() == 0


def test_copies_follow_the_distribution_row_by_row(table):
    """The number of copies is the first whose cumulative probability reaches the row's draw; rows without an id have their own."""
    rows = [(i if i % 2 else None, f"text {i}", "s") for i in range(3000)]
    data = docs(table, rows)
    copies = Counter(r["text"] for r in mixing.mix_sources(data, epochs=1.7, seed=5).collect())
    draws = data.select("text", F.shiftrightunsigned(F.xxhash64(F.lit(5), "doc_id", "text"), 11).alias("draw")).collect()
    for text, draw in draws:
        wanted, below = 0, math.exp(-1.7)
        while below < (draw + 0.5) / 2**53:
            wanted += 1
            below += math.exp(-1.7) * 1.7**wanted / math.factorial(wanted)
        assert copies[text] == wanted
    assert abs(copies.total() - 5100) < 300


def test_slots_are_claimed_in_turns():
    """Shards take turns; each takes the first free slot of its own order."""
    names, size = ["a", "b", "c"], 13
    orders = []
    for name in names:
        start, step = (int.from_bytes(hashlib.sha256(name.encode()).digest()[i:i + 8], "big") for i in (0, 8))
        orders.append([(start + i * (step % (size - 1) + 1)) % size for i in range(size)])
    assert all(sorted(order) == list(range(size)) for order in orders)
    table, turn = [None] * size, 0
    while None in table:
        table[next(slot for slot in orders[turn % 3] if table[slot] is None)] = turn % 3
        turn += 1
    assert list(sharding.fill_slots(names, size)) == table


def test_shards_are_even_and_stable(table):
    names = [f"s{i}" for i in range(50)]
    before, after = sharding.fill_slots(names), sharding.fill_slots(names[:-1])
    sizes = Counter(before).values()
    assert max(sizes) - min(sizes) <= 1
    assert sum(a != b for a, b in zip(before, after, strict=True) if a != 49) < 0.15 * len(before)
    placed = sharding.assign_shards(docs(table, [(i % 5 or None, None, None) for i in range(100)]), names).collect()
    assert len(placed) == 100 and len({(r["doc_id"], r["shard"]) for r in placed}) == 5
    with pytest.raises(ValueError, match="prime"):
        sharding.fill_slots(names, 100)


def test_blocks_follow_aliases_and_rules_come_first(table):
    rules = [url_filters.UrlRule("block", "bad.com"), url_filters.UrlRule("allow", "bad.com", "/fine/"),
             url_filters.UrlRule("allow", "good.org")]
    pages = [
        (1, "http://X.Bad.com/a?b", None), (2, "https://bad.com/fine/1", ""), (3, "http://notbad.com/", "<p>"),
        (4, "http://alias.net/1", '<link rel="canonical" href="http://bad.com/1">'),
        (5, "http://www.alias.net/1/#x", None), (6, "http://far.net/", '<META http-equiv=refresh content="0; url=http://alias.net/1">'),
        (7, "http://both.net/", '<link href="http://bad.com/2" rel=canonical>'),
        (8, "http://bad.com/2", '<link rel="canonical" href="http://good.org/2">'), (9, None, None), (10, "no scheme", None),
        (4, "http://alias.net/1", None), (11, "http://bad.com", None),
    ]
    found = url_filters.judge_urls(table([(*p, "x") for p in pages], "page_id long, url string, html string, host string"), rules)
    rows = {r["page_id"]: tuple(r)[1:] for r in found.collect()}
    assert rows[1] == ("x.bad.com", "/a", "bad.com/", "block") and rows[2][2:] == ("bad.com/fine/", "allow")
    assert {i: rows[i][3] for i in (3, 4, 5, 6, 7, 8, 9, 10, 11)} == {
        3: "allow", 4: "block", 5: "block", 6: "block", 7: "allow", 8: "block", 9: "allow", 10: "allow", 11: "allow"}
    assert rows[9][:3] == ("", "", None) and found.count() == len(pages)


def test_a_prefix_is_only_dropped_before_a_full_host(table):
    addresses = {"http://m.com/x": "m.com/x", "http://www.com/x": "www.com/x", "http://www.a.com/x": "a.com/x", "http://m.a.b.com": "a.b.com"}
    found = table([(u,) for u in addresses], "url string").select(url_filters.address_of(F.col("url"))).collect()
    assert [r[0] for r in found] == list(addresses.values())


def test_declared_links_are_completed_and_both_ends_judged(table):
    meta, at = '<meta content="0; url=%s" http-equiv="refresh">', "http://a.net/x/y.html?q=1"
    targets = {"page2.html": "http://a.net/x/page2.html", "../up?u=/../b": "http://a.net/up?u=/../b", "./": "http://a.net/x/",
               "/top/./z": "http://a.net/top/z", "?p=2": "http://a.net/x/y.html?p=2", "//b.net/c": "http://b.net/c",
               "https://b.net/?url=c": "https://b.net/?url=c", "#part": at + "#part"}
    pages = [(at, meta % t) for t in targets] + [("http://a.net", meta % "c"), (at, '<base href="/d/">' + meta % "e")]
    found = url_filters.page_links(table(pages, "url string, html string")).collect()
    assert [r["target"] for r in found] == [*targets.values(), "http://a.net/c", "http://a.net/d/e"]
    links = table([("http://bad.com/old", "http://new.net/1")], "url string, target string")
    judged = url_filters.judge_urls(table([(1, "http://new.net/1", None)], "page_id long, url string, html string"),
                                    [url_filters.UrlRule("block", "bad.com")], links)
    assert [r["verdict"] for r in judged.collect()] == ["block"]


def test_warc_records_link_to_their_response(table, scratch_dir):
    page = "<html><head><title>A &amp; B</title></head><body><p>one<br>two &lt;é&gt;</p><script>no</script><a href='/x'>l</a>"
    message = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n" + page.encode("latin-1")
    schema = "record_id string, target_uri string, date string, message binary, header string"
    records = warc.derive(table([("<urn:a>", "http://a/", "2025", message, "x"), ("<urn:b>", None, None, None, None),
                                 (None, "u", "d", message, None)], schema))
    rows = {(r["refers_to"], r["warc_type"]): r for r in records.collect()}
    assert len(rows) == 4
    text, facts = rows["<urn:a>", "conversion"], rows["<urn:a>", "metadata"]
    assert text["content"] == "one\ntwo <é>\nl" and text["block_digest"] == warc.digest(text["content"].encode())
    assert "source-header: Content-Type: text/html; charset=latin-1\r\n" in facts["content"]
    assert "title: A & B\r\n" in facts["content"] and "outlink: /x\r\n" in facts["content"]
    warc.write_warc(records.coalesce(1), os.path.join(scratch_dir, "warc"))
    [name] = [f for f in os.listdir(os.path.join(scratch_dir, "warc")) if f.startswith("part-")]
    with open(os.path.join(scratch_dir, "warc", name), "rb") as file:
        data, read = file.read(), 0
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        size = int(head.partition(b"Content-Length: ")[2].split(b"\r\n")[0])
        assert rest[size:size + 4] == b"\r\n\r\n"
        data, read = rest[size + 4:], read + 1
    assert read == 4


def test_compressed_and_chunked_pages_are_read():
    page = "<p>" + "línea " * 50 + "</p>"
    packed = gzip.compress(page.encode())
    chunks = b"".join(b"%x;x=1\r\n%s\r\n" % (len(packed[i:i + 20]), packed[i:i + 20]) for i in range(0, len(packed), 20)) + b"0\r\n\r\n"
    head = b"HTTP/1.1 200 OK\r\ncontent-encoding: %s\r\nTransfer-Encoding: %s\r\n\r\n"
    for message in (head % (b"gzip", b"chunked") + chunks, head % (b"GZIP", b"") + packed, head % (b"deflate", b"") + zlib.compress(page.encode()),
                    head % (b"identity", b"chunked") + page.encode()):
        assert warc.split_response(message)[1] == page
    assert warc.split_response(head % (b"gzip", b"chunked") + chunks)[2] == packed
    assert warc.split_response(head % (b"gzip", b"") + packed[:60])[1] == page[:len(warc.split_response(head % (b"gzip", b"") + packed[:60])[1])]
    assert warc.split_response(head % (b"br", b"") + packed)[1] == warc.split_response(head % (b"gzip", b"") + b"no")[1] == ""


def test_pages_with_open_ends_take_linear_time():
    whole = "<!-- a > b --><p>x<SCRIPT>no</script >y</P>1 < 2<a\nhref=b>z</a><title>t</title>"
    assert (warc.Page(whole).text, warc.Page(whole).links, warc.Page(whole).title()) == ("x y\n1 < 2zt", ["b"], "t")
    assert warc.Page("<title>a\nb</title> <a").title() == "a b"
    started = time.process_time()
    for part in ("<!-- x ", "<script>x ", "<a href ", "<title>x ", "</script ", "<head", "< ", "<a href=x>", "<!-- <script> <a "):
        warc.Page(part * 100_000).title()
    assert time.process_time() - started < 20


def test_index_finds_every_code_in_the_radius_and_most_neighbours(table, monkeypatch):
    monkeypatch.setattr(hamming_index, "BLOCK_ROWS", 700)
    draw = np.random.default_rng(1)
    codes = draw.integers(0, 256, (3000, 4), dtype=np.uint8)
    index = hamming_index.SubstringIndex(codes)
    for radius in (0, 5, 11):
        near = np.flatnonzero(np.bitwise_count(codes ^ codes[7]).sum(axis=1) <= radius)
        assert index.within(codes[7], radius).tolist() == near.tolist()
    vectors = (draw.normal(size=(40, 16))[draw.integers(0, 40, 2500)] + 0.3 * draw.normal(size=(2500, 16))).tolist()
    odd = [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [None] * 16), (9400, [1.0]), (None, vectors[0])]
    rows = table([*enumerate(vectors), *odd, (0, vectors[0])], "vec_id long, embedding array<double>")
    found = hamming_index.nearest_neighbours(rows, rows["vec_id"] % 100 == 0).collect()
    assert len(found) == 250 and all(r["vec_id"] < 9000 for r in found)
    hits = 0
    for query in range(0, 2500, 100):
        true = hamming_index.distances(np.array(vectors), np.array(vectors[query]))
        true[query] = np.inf
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert np.allclose([true[v] for _, v, _ in mine], [s for *_, s in mine]) and [k for k, *_ in mine] == [*range(1, 11)]
        hits += len({v for _, v, _ in mine} & set(np.argsort(true)[:10].tolist()))
    assert hits >= 0.9 * 250
    few = table([(0, [1.0, 0.0]), (5, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r)[:3] for r in hamming_index.nearest_neighbours(few, few["vec_id"] == 0).collect()] == [(0, 1, 5)]
    assert hamming_index.nearest_neighbours(few.limit(0), few["vec_id"] == 0).count() == 0


def test_marginals_equal_those_over_all_labellings():
    draw = np.random.default_rng(4)
    lengths, agree = np.array([1, 2, 5, 6]), 0.7
    evidence = np.where(np.arange(6) < lengths[:, None], draw.normal(size=(4, 6)), 0)
    odds, equal = quality_classifier.marginals(evidence, lengths, agree)
    for chain, length in enumerate(lengths):
        weights = {labels: np.exp(sum(e for e, good in zip(evidence[chain], labels) if good)
                                  + agree * sum(a == b for a, b in pairwise(labels))) for labels in product((0, 1), repeat=length)}
        total = sum(weights.values())
        for line in range(length):
            good = sum(w for labels, w in weights.items() if labels[line]) / total
            assert np.isclose(1 / (1 + np.exp(-odds[chain, line])), good)
            if line:
                assert np.isclose(equal[chain, line], sum(w for x, w in weights.items() if x[line] == x[line - 1]) / total)


def test_without_labels_nothing_speaks_against_a_text(table):
    data = docs(table, [(1, "some words\nMORE $$$", "s"), (2, "", "s")])
    labels = table([(1, 1)], "doc_id long, quality int")
    for known in (labels.limit(0), labels.where("doc_id = 2")):
        scored = quality_classifier.score_documents(data, quality_classifier.train(data, known)).collect()
        assert {r["doc_id"]: round(r["score"], 6) for r in scored} == {1: 1.0, 2: 0.0}
    assert quality_classifier.score_documents(data.limit(0), quality_classifier.train(data.limit(0), labels)).count() == 0


def test_classifier_tells_held_out_junk_apart(table):
    draw = np.random.default_rng(2)
    def made_up(good):
        words = ["".join(draw.choice(list("abcdeilnorst"), 5)) for _ in range(60)]
        lines = [" ".join(words[i:i + 12]) for i in range(0, 60, 12)]
        return "\n".join(line + "." if good else line.upper() + " $$$ | ###" for line in lines)
    rows = [(i, made_up(i % 3 > 0), "s") for i in range(300)] + [(900, None, "s"), (901, "", "s"), (902, " \n", None)]
    data = docs(table, rows)
    labels = table([(i, int(i % 3 > 0)) for i in range(0, 200)] + [(5, None), (None, 1), (7, 0)], "doc_id long, quality int")
    scored = quality_classifier.score_documents(data, quality_classifier.train(data, labels)).collect()
    score = {r["doc_id"]: r["score"] for r in scored}
    assert all((score[i] >= 0.7) == (i % 3 > 0) for i in range(200, 300))
    assert score[900] == score[901] == score[902] == 0.0


def test_classifier_learns_from_every_line_of_long_texts(table):
    start = "plain words in a line.\n" * 5000
    rows = [(i, start + ("more of these words.\n" if i % 2 else "$$$ ### | LOUD\n") * 5000, "s") for i in range(4)]
    labels = table([(i, i % 2) for i in range(4)], "doc_id long, quality int")
    data = docs(table, rows)
    scored = quality_classifier.score_documents(data, quality_classifier.train(data, labels)).collect()
    score = {r["doc_id"]: r["score"] for r in scored}
    assert min(score[1], score[3]) > max(score[0], score[2]) + 0.2


def test_pieces_equal_the_library_and_cover_the_text(table):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [None, "", " ", "  two  spaces ", "日本 🤔 é\x00", "▁x ▁", "<s> </s>", "long" * 9000, "a\n\n b\t"]
    found = sentencepiece_spans.encode_documents(docs(table, [(i, t, None) for i, t in enumerate(texts)]), path)
    library = sentencepiece_spans.sentencepiece.SentencePieceProcessor(model_file=path)
    for row in found.collect():
        text = texts[row["doc_id"]] or ""
        ids = np.frombuffer(row["token_ids"], "<u4").tolist()
        assert ids == library.encode(text, add_bos=True, add_eos=True) and row["decoded"] == library.decode(ids)
        ends = np.frombuffer(row["token_ends"], "<u4").astype(int)
        assert ends[-1] == len(text.encode()) and (np.diff(ends) >= 0).all() and row["n_tokens"] == len(ends)


def test_longest_match_in_the_character_map_keeps_offsets():
    encoder = sentencepiece_spans.SpanEncoder(open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read())
    encoder.replacements = {b"a": b"A", b"ab": b"xyz", "é".encode(): b"e"}
    encoder.longest, encoder.mapped_start[[97, 0xC3]] = 2, True
    text, origin = encoder.normalise("cab é".encode())
    assert text == "▁cxyz▁e" and origin.tolist() == [0, 0, 0, 0, 1, 1, 1, 3, 3, 3, 4, 6]
