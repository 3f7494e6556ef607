import math
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from geotrend.llm import importance, language_model, toxicity
from geotrend.llm.html_blocks import blocks
from geotrend.llm.html_extraction import extract, main_text, trained
from geotrend.llm.html_training import labelled_pages
from geotrend.llm.tables import encode_words

WORDS = "river stone cloud window garden paper morning table quiet little yellow north simple".split()


def sentence(chance, extra=()):
    words = chance.choices(WORDS, k=chance.randint(5, 60)) + list(extra)
    chance.shuffle(words)
    return " ".join(words)


def test_toxicity_generalises_to_misspellings():
    chance = random.Random(1)
    # Made-up insults for the test.
    texts = [(sentence(chance, [["blorgface", "snarkwit"][i // 4 % 2]] if i % 4 == 0 else ()), i % 4 == 0) for i in range(800)]
    model = toxicity.train(pa.array([t for t, _ in texts]), np.array([float(y) for _, y in texts]))
    held = [(sentence(chance, ["snarkwits"] if i % 2 else ()), i % 2) for i in range(100)]
    score = model.score(pa.array([t for t, _ in held]))
    assert np.mean((score >= 0.5) == np.array([y for _, y in held])) > 0.95
    assert (model.score(pa.array([None, "", " "])) < 0.5).all()


def test_toxicity_does_not_grow_with_length():
    chance = random.Random(12)
    # Made-up insults for the test.
    texts = [(sentence(chance, ["blorgface"] if i % 4 == 0 else ()), i % 4 == 0) for i in range(800)]
    model = toxicity.train(pa.array([t for t, _ in texts]), np.array([float(y) for _, y in texts]))
    even = lambda t: t if len(t.split()) % 2 == 0 else t + " river"
    clean, toxic = even(sentence(chance)), even(sentence(chance, ["blorgface"]))
    once, often = model.score(pa.array([clean, toxic])), model.score(pa.array([" ".join([clean] * 500), " ".join([toxic] * 500)]))
    assert np.allclose(once, often) and once[0] < 0.5 <= once[1]
    joined = " ".join(t for t, y in texts if not y)
    assert model.score(pa.array([joined]))[0] < 0.5 <= model.score(pa.array([joined + " " + toxic]))[0]


def test_toxicity_slopes_match_differences():
    batch = toxicity._Batch(pa.array(["river stone blorgface", "river", "", None]), np.array([1.0, 0.0, 0.0, 1.0]))
    chance = np.random.default_rng(3)
    at = [chance.normal(0, 0.5, (toxicity.BUCKETS, 2)), chance.normal(0, 1, (2, 2)), np.array([0.0, -1.0])]

    def loss(parameters):
        embedding, softmax, bias = parameters
        score = toxicity.Model(embedding @ (softmax[:, 1] - softmax[:, 0]), bias[1] - bias[0]).score(pa.array(["river stone blorgface", "river", "", None]))
        return -np.mean(np.log(np.where(batch.toxic > 0, score, 1 - score))) + toxicity.DECAY / 2 * np.sum(embedding ** 2)

    slopes = batch.slopes(*at)
    for which, place in ((0, (batch.bucket[0], 1)), (1, (0, 1)), (1, (1, 0)), (2, (1,))):
        ends = []
        for step in (1e-4, -1e-4):
            moved = [p.copy() for p in at]
            moved[which][place] += step
            ends.append(loss(moved))
        assert abs((ends[0] - ends[1]) / 2e-4 - slopes[which][place]) < 1e-5


def test_toxicity_keeps_columns_and_rows(spark):
    docs = spark.createDataFrame([(1, "a", 0.1), (1, "a", 0.1), (None, None, None)], "doc_id long, text string, toxicity double")
    scored = toxicity.scored(docs, toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int")))
    assert scored.columns == ["doc_id", "text", "toxicity", "toxicity_"]
    assert [r.toxicity_ < 0.5 for r in scored.collect()] == [True] * 3
    assert toxicity.scored(docs.limit(0), toxicity.train(pa.array([], pa.string()), np.zeros(0))).count() == 0


def test_importance_sampling_prefers_the_target(spark):
    chance = random.Random(2)
    # Made-up junk text for the test.
    rows = [(i, sentence(chance) if i % 2 else " ".join(chance.choices(["%%#", "&&*", "@@!"], k=30))) for i in range(200)] + [(None, None), (500, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = docs.where("doc_id % 2 = 1 and doc_id < 100").select("doc_id")
    drawn = importance.resample(docs, target, 0.5).collect()
    assert len(drawn) == 101 and sorted(r.draw for r in drawn) == list(range(101))
    assert sum(1 for r in drawn if r.doc_id is not None and r.doc_id % 2) >= 98
    assert importance.resample(docs.limit(0), target, 0.5).count() == 0


def test_importance_draw_does_not_depend_on_how_rows_are_stored(spark):
    chance = random.Random(3)
    rows = [(i % 250, sentence(chance)) for i in range(300)] + [(None, "river stone")] * 20 + [(7, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = docs.where("doc_id < 50").select("doc_id")
    draw = lambda d: [tuple(r) for r in importance.resample(d, target, 0.4).orderBy("draw").collect()]
    first = draw(docs.coalesce(1))
    assert len(first) == round(0.4 * len(rows)) and first == draw(docs.repartition(5))


def test_language_scores_match_counts(spark):
    chance = random.Random(4)
    rows = [(i, sentence(chance).title()) for i in range(60)] + [(60, None), (61, " "), (62, "unseenword River"), (None, "river"), (5, "river stone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tokens = lambda t: (t or "").lower().split() + [""]
    count = Counter(w for i, t in rows if i is None or i % 10 != 2 for w in tokens(t))
    total, distinct = sum(count.values()), len(count)
    expected = Counter()
    for i, t in rows:
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens(t))
        expected[i, len(tokens(t)), sum(w in count for w in tokens(t)), total, round(base, 6)] += 1
    found = language_model.scores(docs, F.col("doc_id") % 10 == 2).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 and math.isfinite(r.score) for r in found)
    assert language_model.scores(docs.limit(0), F.lit(False)).count() == 0


def grams_of(texts):
    ids, offsets, words = encode_words(pa.array(texts))
    return language_model.grams(pa.concat_arrays([words, pa.array([""])]), ids, offsets[1:])


def test_next_byte_probabilities_sum_to_one():
    seen, _ = grams_of(["ab abc b", "abc ab"])
    for context in np.unique(seen >> np.uint64(8)):
        every = context << np.uint64(8) | np.arange(256, dtype=np.uint64)
        whole = np.union1d(seen, every)
        n = np.array([(seen == g).sum() for g in whole])
        cost = language_model.prices(whole, n, {}, language_model.learn(whole, n, {}))
        assert abs((10 ** cost[np.isin(whole, every)]).sum() - 1) < 1e-5


def test_language_scores_depend_on_word_order(spark):
    chance = random.Random(5)
    pairs = list(zip(WORDS[::2], WORDS[1::2]))
    rows = [(i, " ".join(w for pair in chance.choices(pairs, k=20) for w in pair)) for i in range(200)]
    kept = " ".join(w for pair in pairs for w in pair)
    swapped = " ".join(w for pair in pairs for w in reversed(pair))
    docs = spark.createDataFrame(rows + [(1000, kept), (1001, swapped)], "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.scores(docs, F.col("doc_id") >= 1000).where("held_out").collect()}
    assert abs(found[1000].base_score - found[1001].base_score) < 1e-9
    assert found[1000].score > found[1001].score + 3


def test_scores_do_not_depend_on_chunks_and_buckets(spark, monkeypatch):
    chance = random.Random(6)
    texts = [" ".join("".join(chance.choices("abcdefgh", k=chance.randint(1, 9))) for _ in range(60)) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = lambda: {r.doc_id: (r.score, r.base_score) for r in language_model.scores(docs, F.col("doc_id") % 10 == 0).collect()}
    docs = docs.coalesce(1)
    whole = score()
    docs = docs.repartition(3)
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 200_000)
    split = score()
    assert len(whole) == len(split) == len(texts)
    assert all(abs(split[i][1] - whole[i][1]) < 1e-6 for i in whole)
    assert all(abs(split[i][0] / whole[i][0] - 1) < 0.01 for i in whole)


def test_contexts_are_counted_exactly(spark):
    texts = ["ab abc b", "abc ab", "Ünder öl", "", "ab " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    cut = language_model.written(language_model.chunks(docs, F.lit(False)), "text-chunks")
    counted = language_model.bucket_counts(cut, 4)
    every, _ = grams_of(texts)
    found = Counter()
    for row in counted.collect():
        whole = np.cumsum(language_model.unpacked(row.grams, np.uint64), dtype=np.uint64)
        found.update(dict(zip(whole.tolist(), language_model.unpacked(row.n, np.int64).tolist())))
    assert found == Counter(every.tolist())
    for order, (entries, n) in language_model.shared_counts(counted).items():
        low = np.uint64(8 * (language_model.LONGEST - order + 1))
        assert dict(zip(entries.tolist(), n.tolist())) == Counter((every >> low << np.uint64(8) | every & np.uint64(255)).tolist())


def test_page_labels_on_unseen_pages():
    field, wrong, total = trained(), 0, 0
    for page, labels in labelled_pages(seed=11, pages=100):
        found = field.labels([f for _, f in blocks(page)])
        wrong += sum(a != b for a, b in zip(found, labels))
        total += len(labels)
    assert wrong / total < 0.02


def test_elements_without_end_tags_keep_the_text_after_them():
    for tag in ("<svg/>", '<svg class="icon" />', "<svg>", "<select>", "<object>", "<noscript>", "<template>"):
        assert [t for t, _ in blocks(f"<p>Before</p>{tag}<p>After</p>")] == ["Before", "After"], tag
    assert [t for t, _ in blocks("<svg/><p>Between</p><svg><text>drawn</text></svg><p>After</p>")] == ["Between", "After"]
    assert [t for t, _ in blocks("<p>Before</p><script>var x = 1")] == ["Before"]


def test_attributes_do_not_leak_into_the_text():
    cases = {"<p class=it's>One</p>": "One", """<p title='a > b' class="x>y">One</p>""": "One", "<p title=\"open>One</p>": "One",
             "<p a=b=c d = 'e'f>One</p>": "One", "</>One</ p>": "One", "One <p class='x": "One", "1 < 2 <b>and</b> 3 > 2": "1 < 2 and 3 > 2",
             '<a "quoted" href=/x/>One</a>': "One"}
    for page, text in cases.items():
        assert " ".join(t for t, _ in blocks(page)) == text, page


def test_time_of_a_page_grows_with_its_length():
    # Made-up markup that invites a scanner to start over at every tag.
    for piece in ("<p class=\"x>it's ", "<p class='x", "<svg>", "<", "<!", "<div>", "<div></b>", "<div>a", "<a =' =\" ", "</select <select>"):
        start = time.process_time()
        blocks(piece * (1_000_000 // len(piece)))
        assert time.process_time() - start < 20, piece


def test_main_text_of_odd_pages(spark):
    page = ('<nav><a href="/">Home</a></nav><script>var t="</p>";</script><article><h1>A title</h1><p>First &amp;\n second <b>bold</b>.'
            '<p>An open paragraph that ends here.</article><footer>&copy; someone</footer><scr')
    field = trained()
    assert main_text(page, field) == "A title First & second bold. An open paragraph that ends here."
    rows = [(1, "u", page, "x"), (2, None, None, "x"), (None, "u", "", "x"), (3, "u", "<<<>< not html", "x"), (3, "u", "<p", "x")]
    found = extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), field).collect()
    assert len(found) == 5 and found[1].text == found[2].text == ""
