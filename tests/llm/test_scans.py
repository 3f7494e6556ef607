import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geotrend.llm import cutting_stock, decontamination, licenses, packing, warc
from geotrend.llm.tokens import Vocabulary


def test_archives_round_trip(spark):
    rows = [(3, "http://b.example.org/x?q=1", "<p>é</p>"), (1, "https://a.example.org", "<p>é</p>"), (2, None, None), (4, "http://b.example.org/x?q=1", ""),
            (5, "bad url\n", "long " * 50_000), (3, "http://b.example.org/x?q=1", "<p>é</p>"), (None, "http://c", "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = warc.archive_folder(pages)
    parts = warc.index(warc.write(pages, folder), folder, block=2)
    keys = pages.select(warc.capture_key(F.col("url"), F.col("page_id")).alias("key"))
    found = warc.read(warc.lookup(keys, parts, folder), folder).collect()
    digest = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    first = {"<p>é</p>": 1, "": 2, "long " * 50_000: 5}
    expected = [(i, len((h or "").encode()), digest(h), None if first[h or ""] == i else first[h or ""]) for i, _, h in rows]
    order = lambda rows: sorted(rows, key=str)
    assert order((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in found) == order(expected)
    by_url = warc.lookup(pages.where("page_id = 4").select(F.concat(warc.url_key(F.col("url")), F.lit(" ")).alias("key")), parts, folder)
    assert by_url.count() == 3
    empty = warc.write(pages.limit(0), folder)
    assert warc.read(warc.lookup(keys, warc.index(empty, folder), folder), folder).count() == 0


def test_licence_places_match_a_word_scan(spark):
    chance = random.Random(6)
    names = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    words = "GNU general public License apache cc BY mit the Кc ié".split()
    texts = [" ".join(chance.choices(words, k=chance.randint(0, 60))) for _ in range(200)] + [None, "", "CC-BY-NC, cc_by", "Apache License, Version 2.0"]
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), texts[row.doc_id] or "")
        split = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = sorted((i, label) for name, label in names.items() for i in range(len(split)) if split[i:i + len(name.split())] == name.split())
        assert row.n_words == len(split)
        assert sorted((n.place, n.label) for n in row.notices if n.base) == places
    labels = {n.label for n in found[-2].notices}, {n.label for n in found[-1].notices}
    assert "cc-by-nc" in {n.label for r in found if r.doc_id == 202 for n in r.notices} and any(len(s) for s in labels)
    assert licenses.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_ordinary_notices_name_their_version(spark):
    texts = {"the GNU General Public License as published by the Free Software Foundation, either version 3 of the License": {"gpl", "gpl-3.0"},
             "under the Apache License, Version 2.0 (the License)": {"apache", "apache-2.0"},
             "// SPDX-License-Identifier: MIT": {"mit"}, "# SPDX-License-Identifier: GPL-2.0-only": {"gpl-2.0"},
             "the license identifier of spdx": set(), "version 3 of the license": set()}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: {n.label for n in r.notices} for r in licenses.scan(docs).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_notices_match_a_search_for_every_template(spark):
    chance = random.Random(13)
    pieces = [t.text for t in licenses.TEMPLATES] + "license version 2 3 0 gnu mit by cc the spdx identifier".split()
    texts = [" ".join(chance.choices(pieces, k=chance.randint(1, 12))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    frequency = licenses.frequencies(docs)
    for row in licenses.scan(docs).collect():
        words, expected = texts[row.doc_id].split(), set()
        for t in licenses.TEMPLATES:
            rare = licenses.rare_words(t, frequency)
            for start in range(len(words)):
                fits = sum(words[start + i:start + i + 1] == [w] for w, i in rare) / len(rare)
                if fits >= licenses.AGREEMENT and all(words[start + i:start + i + len(key)] == key for i, key in t.key_places()):
                    expected.add((t.label, start, fits))
        assert {(n.label, n.place, n.agreement) for n in row.notices} == expected


def test_leaks_are_found_reordered_and_clean_text_is_not(spark):
    chance = random.Random(7)
    word = lambda: "".join(chance.choices("abcdefghij", k=5))
    text = lambda n: [word() for _ in range(n)]
    items = [text(30) for _ in range(5)] + [["tiny"]]
    whole, swapped = items[0], items[1][15:] + text(10) + items[1][:15]
    rows = [(1, text(50) + whole + text(50)), (2, swapped), (3, text(200)), (4, items[2][:8] + text(100)), (5, ["tiny"]), (1, text(50)), (None, whole)]
    docs = spark.createDataFrame([(i, " ".join(t).title() + ".", "x") for i, t in rows] + [(6, None, "x"), (7, "", "x")], "doc_id long, text string, run string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None)], "item_id long, text string")
    found = decontamination.leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.n_tiles) for r in found} == {(1, 0, 1), (2, 1, 2), (None, 0, 1), (5, 5, 1)}
    assert decontamination.leaks(docs.limit(0), benchmark).count() == decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def plain_tiling(doc, item, width):
    """Words covered and number of tiles, found by looking at every pair of places each time."""
    doc, item, covered, count = list(doc), list(item), 0, 0
    while True:
        best = (0, 0, 0)
        for d in range(len(doc)):
            for i in range(len(item)):
                n = 0
                while d + n < len(doc) and i + n < len(item) and doc[d + n] is not None and doc[d + n] == item[i + n]:
                    n += 1
                best = max(best, (n, -d, -i))
        n, d, i = best[0], -best[1], -best[2]
        if n < width:
            return covered, count
        doc[d:d + n], item[i:i + n] = [None] * n, [None] * n
        covered, count = covered + n, count + 1


def test_leaks_match_plain_tiling_where_runs_are_common(spark):
    chance = random.Random(14)
    phrases = [chance.choices("abcdefgh", k=6) for _ in range(6)] + [list("aaaaaaa")]
    text = lambda n: [w for _ in range(n) for w in chance.choice(phrases)[:chance.randint(3, 7)]]
    items, texts = [text(k) for k in (1, 2, 3, 4, 6, 6)], [text(chance.randint(1, 9)) for _ in range(60)]
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], f"{name} long, text string")
    expected = set()
    for d, doc in enumerate(texts):
        for i, item in enumerate(items):
            covered, count = plain_tiling(doc, item, 5)
            if len(item) >= 5 and covered >= len(item) / 2 or doc == item:
                expected.add((d, i, covered / len(item) if len(item) >= 5 else 1.0, count if len(item) >= 5 else 1))
    found = decontamination.leaks(table(texts, "doc_id"), table(items, "item_id")).collect()
    assert len(expected) > 20 and {(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in found} == expected


def test_tiles_do_not_overlap():
    shared = [(i, i) for i in range(10)] + [(i + 20, i + 5) for i in range(10)]
    assert decontamination.tiles(shared, 3) == [(0, 0, 12), (27, 12, 5)]


def test_plan_of_full_bins_wastes_almost_nothing():
    chance, demand = random.Random(8), {}
    for _ in range(2000):  # bins that are exactly full, so 2000 is the fewest possible
        room = 64
        while room:
            size = chance.randint(1, room)
            demand[size] = demand.get(size, 0) + 1
            room -= size
    lengths = sorted(demand)
    got, used = {}, 0
    for n, items in cutting_stock.plan(np.array(lengths), np.array([demand[s] for s in lengths]), 64):
        assert sum(size * k for size, k in items.items()) <= 64
        used += n
        for size, k in items.items():
            got[size] = got.get(size, 0) + n * k
    assert got == demand and 2000 <= used <= 2030


def test_packing_places_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference, vocabulary = Tokenizer.from_file(path), Vocabulary.read(path)
    chance = random.Random(9)
    odd = [None, "", " ", "a  b", "a \n b\n\n", "tail ", "ünï cödé", "x　 y", "don't", "日本語 text", "<|endoftext|>",
           "one <|endoftext|> two<|endoftext|>three"]  # made up: texts that spell the end token
    texts = odd + [" ".join(chance.choices(["river", "stone,", "cloud.\n"], k=chance.randint(1, 900))) for _ in range(60)]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary, 256, with_ids=True).collect()
    for i, text in enumerate(texts):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [t for r in mine for t in r.ids]
        assert ids == reference.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.doc_tokens == len(ids) for r in mine)
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 256
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
    assert [len(v) for v in vocabulary.encode(pa.array([None, "a"]))] == [0, 1]
