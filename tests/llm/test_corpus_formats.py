"""Archives, token files, page text, pseudonyms and language model scores on rows made up for the tests."""

import calendar
import collections
import gzip
import io
import math
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadence.llm.language_model import _automaton, _Tokens, score_texts, word_chances
from cadence.llm.page_text import extract_text, page_text
from cadence.llm.pseudonyms import pseudonymise
from cadence.llm.token_files import read_sequence, token_index, write_token_files
from cadence.llm.warc_records import digest, read_records, record
from cadence.llm.web_archive import read_archive, write_archive

TEXTS = [None, "", " ", "the cat sat", "The cat  sat\non the mat.", "été—naïve, 12,5 %!! don't", "a\t\tb \n\n c", "<|endoftext|>  x",
         "the cat sat on the mat and the dog sat on the cat " * 40, "日本語 のテキスト"]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(3 * i % 10, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_archive_round_trip(spark, scratch):
    pages = [(1, "http://a/ b\r\n", "<p>é"), (2, None, None), (3, "http://c", "<p>é"), (4, "http://d", ""), (5, "http://e", "x" * 200_000), (6, "f", "<p>é")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in read_archive(write_archive(table, os.path.join(scratch, "all"))).collect()}
    last = {html or "": i for i, _, html in pages}
    for i, _, html in pages:
        r, payload = rows[i], (html or "").encode()
        kept = last[html or ""]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), digest(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if kept == i else ("revisit", kept))
    rows = read_archive(write_archive(table, os.path.join(scratch, "large"), least_bytes=10)).collect()
    assert {r.record_type for r in rows} == {"response"}
    assert read_archive(write_archive(table.limit(0), os.path.join(scratch, "none"))).count() == 0


def test_damaged_records_are_refused():
    good = record(1, "http://a", "2026-03-01T00:00:00Z", b"hello", None, False)
    assert [r.payload for r in read_records(io.BytesIO(good * 3))] == [b"hello"] * 3
    # Deliberately corrupted: another payload under the old digest, and a file cut short.
    packed = zlib.compress(zlib.decompress(good, 31).replace(b"hello", b"hallo"), wbits=31)
    for damaged in (packed, good[:-20]):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(damaged)))


def test_token_files_round_trip(spark, docs, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(docs, os.path.join(scratch, "tokens"), path, length=16)
    rows = {r.doc_id: r for r in token_index(spark, files).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for doc_id, text in sorted((3 * i % 10, t) for i, t in enumerate(TEXTS)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        r = rows[doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    ids, mask = read_sequence(files.orderBy("place").first().path, 0)
    assert len(ids) == 16 and len(mask) == 2 and not ids.flags.owndata


def test_base_scores_and_gain_on_held_out_texts(spark, docs):
    train = [i for i in range(10) if i % 4]
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    tokens = {3 * i % 10: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
              for i, t in enumerate(TEXTS)}
    counts = collections.Counter(token for i in train for token in tokens[i])
    n = sum(counts.values())
    for i, own in tokens.items():
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 4 == 0, len(own), sum(counts[t] > 0 for t in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (len(counts) + 1))) for t in own))
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())


def expected_score(tokens, trained, order, weight):
    """Log10 probability of each text by the formula, counting n-grams in plain Python."""
    counts = collections.Counter()
    for i in trained:
        own = ["<start>", *tokens[i]]
        counts.update(tuple(own[a:a + size]) for size in range(1, order + 1) for a in range(len(own) - size + 1))
    words = {w for own in tokens.values() for w in own}
    known = {w: counts[w,] for w in words if counts[w,]}
    n, once = sum(known.values()), sum(c == 1 for c in known.values())
    new = len(words) - len(known)
    left = (once + 1) / (n + 2) if new else 0

    def chance(before, word):
        if not before:
            return (1 - left) * known[word] / n if word in known else left / new
        shorter = chance(before[1:], word)
        return (counts[*before, word] + weight * shorter) / (counts[before] + weight)
    scores = {}
    for i, own in tokens.items():
        own = ["<start>", *own]
        scores[i] = sum(math.log10(chance(tuple(own[max(0, at - order + 1):at]), own[at])) for at in range(1, len(own)))
    return scores


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_the_formula(spark, order, monkeypatch):
    monkeypatch.setattr("cadence.llm.language_model.BLOCK_BYTES", 500)
    rng = random.Random(order)
    texts = {i: rng.choices(["a", "b", "c", "d", *(f"new{i}x{k}" for k in range(2))], [9, 5, 2, 1, 0.3, 0.3], k=rng.randrange(30)) for i in range(60)}
    table = spark.createDataFrame([(i, " ".join(own)) for i, own in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_texts(table, F.col("doc_id") % 3 != 0, order=order).collect()}
    expected = expected_score({i: [*own, "<end>"] for i, own in texts.items()}, [i for i in texts if i % 3], order, 20.0)
    assert found == pytest.approx(expected)


def test_chances_of_all_next_words_sum_to_one():
    texts = pa.chunked_array([["a b a c b a b b c a", "c c a", "unseen other words"]])
    tokens = _Tokens(texts, np.array([True, True, False]), 2)
    start, end, *words = (tokens.numbers[0][at] for at in (0, 11, 1, 2, 4, 18, 19, 20))
    n_train = int(tokens.counts[0].sum() - tokens.counts[0][start])
    model, states = _automaton(tokens, tokens.counts, word_chances(tokens.counts[0], n_train, n_once=0, n_new=3), weight=3.0)
    for before in (start, *words):
        total = sum(10 ** model.score([int(word)], int(states[before])) for word in (end, *words))
        assert total == pytest.approx(1)


def test_page_layout():
    assert page_text("<title>t</title><p>a<p>b <b>c</b><br>d<div hidden>no</div><script>no</script>") == "a\n\nb c\nd"
    assert page_text("<ul><li>x<li>y<ol><li>z</ol></ul>t") == "- x\n- y\n  1. z\n\nt"
    assert page_text("<table><tr><th>name<th>n<tr><td>alpha<td>1<tr><td>b<td>22</table>") == "name   n\nalpha  1\nb      22"
    assert page_text("a &amp; b<span style='display: none'>no</span><!-- no -->") == "a & b"
    assert page_text("<div>" * 5000 + "deep") == "deep" and page_text("") == ""


def test_cells_over_several_rows_and_columns_keep_their_place():
    assert page_text("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>dd<td>e<tr><td>f<td colspan=2>g<tr><td>h<td>i<td>j</table>") == (
        "a  b   c\n   dd  e\nf  g\nh  i   j")
    assert page_text("<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>") == "a  b\n   c\n   d"


def test_visibility_may_return_but_not_display():
    assert page_text("<div style='visibility:hidden'>a<b style='visibility: visible'>b</b></div>c") == "b\nc"
    assert page_text("<div style='display:none'>a<b style='visibility: visible'>b</b></div>c") == "c"
    assert page_text("<dialog>a</dialog><dialog open>b</dialog>") == "b"


def test_records_of_other_writers_are_read():
    def member(kind, content_type, block, *headers):
        lines = [b"WARC/1.0", b"WARC-Type: " + kind, b"WARC-Record-ID: <urn:uuid:1>", b"Content-Type: " + content_type,
                 b"Content-Length: %d" % len(block), *headers]
        return gzip.compress(b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n")
    body = "é".encode() * 3
    http = b"HTTP/1.1 200 OK\r\nX-City: Z\xfcrich\r\n\r\n" + body
    archive = (member(b"warcinfo", b"application/warc-fields", b"software: made up for the test\r\n")
               + member(b"request", b"application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n")
               + member(b"response", b"application/http; msgtype=response", http, b"WARC-Payload-Digest: sha1:" + digest(body).encode()))
    info, request, response = read_records(io.BytesIO(archive))
    assert info.payload.startswith(b"software") and request.http == {"host": "a"}
    assert response.http == {"x-city": "Zürich"} and response.payload == body
    wrong = member(b"response", b"application/http", http, b"WARC-Payload-Digest: sha1:" + digest(b"").encode())
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(wrong)))


@pytest.mark.parametrize("html", ["<ul><li>x" * 4000, "<div>x" * 10_000, "<table><tr><td>x" * 2500, "<p>x<span>" * 4000, "<b>x</i>" * 5000,
                                  "<table><tr><td>" + "long " * 2400 + "<td>b" + "<tr><td>a<td>b" * 1000,
                                  "<table>" + "<tr><td colspan=1000 rowspan=1000>a<td>b" * 600])
def test_time_and_output_stay_in_proportion_to_the_page(html):
    start = time.process_time()
    text = page_text(html)
    assert time.process_time() - start < 2 and len(text) < 5 * len(html)
    assert text.count("x") == html.count("x") and text.count("b") == re.sub("<[^>]*>", "", html).count("b")


def test_misplaced_table_content_is_shown():
    assert page_text("<table><tr><form><td>a</td><td>b</td></form></tr><tr><td>c<td>d</table>") == "a  b\nc  d"
    assert page_text("<table><tr>loose<td>a</td></tr><div>above</div><tr><td>b</table>") == "loose\nabove\na\nb"
    assert page_text("<table><form><tr><td>a<tr><td>b</form></table>after") == "a\nb\n\nafter"
    assert page_text("<table><tr><template><td>no</template><td>a</table>") == "a"


def test_head_without_end_tag():
    assert page_text("<html><head><title>t</title><body>Plain text<p>more") == "Plain text\n\nmore"
    assert page_text("<head><title>t</title>\n<meta charset=x>Plain <b>text</b>") == "Plain text"
    assert page_text("<head><title>t</title><input value=x></head>") == "x"


def test_formulas_are_shown():
    assert page_text("let <math><semantics><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></semantics></math> be") == "let x=1 be"


def test_page_text_keeps_rows(spark):
    pages = spark.createDataFrame([(1, None), (1, "<p>x"), (None, "")], "page_id long, html string")
    assert sorted(map(tuple, extract_text(pages).collect()), key=str) == sorted([(1, None), (1, "x"), (None, "")], key=str)


def test_pseudonyms_keep_format_and_links(spark):
    # All values are made up.
    values = ["4111 1111 1111 1111", "+1 (988) 555-2485", "10.20.30.40", "2024-02-29", "jo.doe7@mail.example.com", "password=abc123def456"]
    kept = ["4111 1111 1111 1112", "300.1.1.1", "2023-02-31", "3.14", None, ""]
    rows = [(i, f"see {v}, {v}.") for i, v in enumerate(values)] + [(i + 10, v) for i, v in enumerate(kept)]
    out = {r.doc_id: r for r in pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    for i, value in enumerate(values):
        first, second = re.fullmatch(r"see (.*), (.*)\.", out[i].text).groups()
        assert first == second != value and out[i].n_replaced == 2
    assert re.fullmatch(r"see 4\d{3} \d{4} \d{4} \d{4}, .*", out[0].text) and re.match(r"see \+1 \([2-9]\d\d\) \d{3}-\d{4},", out[1].text)
    assert [(out[i + 10].text, out[i + 10].n_replaced) for i in range(len(kept))] == [(v, 0) for v in kept]


def test_pseudonyms_of_further_formats_are_one_to_one(spark):
    # All values are made up.
    dates = [f"{a:02}/{b:02}/{year}" for a in range(1, 32) for b in range(1, 32) for year in (1984, 2001) if min(a, b) < 13 and max(a, b) < 29]
    dates += ["29/02/1984", "02/29/2000", "30/04/2001", "12/31/1999", "31/12/1999"]
    numbers = [f"{area:03}-{group:02}-6789" for area in (1, 123, 665, 667, 899) for group in range(1, 100)]
    phones = [f"+44 20 7946 0{k:03}" for k in range(300)]
    values = [*dates, *numbers, *phones]
    kept = ["30/02/1984", "13/13/1984", "666-45-6789", "123-00-6789", "000-12-1234", "1/2", "+44"]
    table = spark.createDataFrame(list(enumerate([*values, *kept])), "doc_id long, text string")
    out = {r.doc_id: r.text for r in pseudonymise(table, "key").collect()}
    new = [out[i] for i in range(len(values))]
    assert len(set(new)) == len(values) and sum(a == b for a, b in zip(new, values)) < 15
    assert [re.sub(r"\d", "0", a) for a in new] == [re.sub(r"\d", "0", b) for b in values]
    assert [out[len(values) + k] for k in range(len(kept))] == kept
    for old, date in zip(dates, new):
        a, b, year = map(int, date.split("/"))
        days = [d for d, m in ((a, b), (b, a)) if m < 13 and d <= calendar.monthrange(year, m)[1]]
        assert days, (old, date)


def test_long_unbroken_text_takes_seconds(spark):
    start = time.time()
    texts = ["a" * 1_000_000, "a." * 300_000 + "@", "x" * 200_000 + " jo@mail.example"]
    out = {r.doc_id: r.text for r in pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()}
    assert out[0] == texts[0] and out[1] == texts[1] and out[2] != texts[2] and time.time() - start < 20


def test_cards_beside_other_numbers(spark):
    # All numbers are made up.
    card, short = "4111 1111 1111 1111", "3782 822463 10005"
    texts = [card, f"{card} {card}", f"{card} 12/25", f"2024 {card} 123", f"{short} {short} 1234", f"{card} 2024-02-29", f"10 20 {card}-7",
             "4111111111111111 4111111111111111", "1 2 3 " * 3000, "41 11 11 11 11 11 11 11"]
    out = {r.doc_id: r.text for r in pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()}
    new = out[0]
    assert new != card and out[1] == f"{new} {new}" and out[2] == f"{new} 12/25" and out[3] == f"2024 {new} 123" and out[6] == f"10 20 {new}-7"
    first, second = re.fullmatch(r"(3\d{3} \d{6} \d{5}) (3\d{3} \d{6} \d{5}) 1234", out[4]).groups()
    assert first == second != short
    assert re.fullmatch(rf"{new} \d{{4}}-\d\d-\d\d", out[5]) and out[5] != texts[5]
    assert out[7] == " ".join([new.replace(" ", "")] * 2) and out[8] == texts[8]
    assert out[9].replace(" ", "") == new.replace(" ", "")
