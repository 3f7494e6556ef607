import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from geotrend.llm import exact_dedup, simhash
from geotrend.llm.components import connected_components

SCHEMA = "doc_id long, text string, digest string, fingerprint string, row int"
# Made-up rows with extra columns whose names the operators use themselves.
ROWS = [(1, "Same words here"), (2, "Same  words\there"), (3, "samewordshere"), (4, None), (5, ""), (6, " \n "),
        (7, "Same words here"), (7, "Same words here"), (8, "Another text"), (8, "A second text of one id"), (None, "Another text"),
        (9, "long " * 30_000), (10, "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "d", "f", 1) for i, t in ROWS], SCHEMA)


def test_exact_duplicates_match_grouping(docs):
    groups = {}
    for doc, text in ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc is None, doc or 0))
    found = exact_dedup.duplicates(docs).collect()
    assert len(found) == len(ROWS)
    expected = {hashlib.sha256(k.encode()).digest(): (min(v)[2] or None, len(v)) for k, v in groups.items()}
    assert {(bytes(r.digest), r.keep_id, r.group_size) for r in found} == {(k, *v) for k, v in expected.items()}
    assert sum(r.kept for r in found) == len(groups)


def test_index_takes_later_arrivals_and_deletions(spark, docs):
    marked = spark.createDataFrame(exact_dedup.digests(docs).collect(), exact_dedup.digests(docs).schema)
    index = exact_dedup.insert(marked)
    again = exact_dedup.insert(marked, index)
    sizes = {bytes(r.digest): r.group_size for r in index.collect()}
    assert {bytes(r.digest): r.group_size for r in again.collect()} == {k: 2 * n for k, n in sizes.items()}
    gone = marked.where("doc_id = 1").select("digest")
    left = {bytes(r.digest) for r in exact_dedup.delete(index, gone.union(spark.sql("select unhex('00')"))).collect()}
    assert left == set(sizes) - {bytes(r.digest) for r in gone.collect()}


def test_cuckoo_index_grows_and_forgets():
    index = exact_dedup.CuckooIndex(buckets=2)
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, key in enumerate(keys):
        index.put(key, i)
    assert index.buckets > 2 and index.size == 3000 and all(index.get(k) == i for i, k in enumerate(keys))
    assert all(index.delete(k) for k in keys[::2]) and not index.delete(keys[0])
    assert [index.get(k) for k in keys[:4]] == [None, 1, None, 3] and index.size == 1500


def brute_components(marks, bits):
    parent = list(range(len(marks)))
    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= bits:
                parent[root(i)] = root(j)
    return [root(i) for i in range(len(marks))]


def test_near_duplicates_match_all_pairs(spark):
    chance = random.Random(3)
    base = [" ".join(chance.choice("alpha beta gamma delta epsilon zeta".split()) for _ in range(300)) for _ in range(8)]
    texts = [None, "", "one two", "One Two"] + [t.replace("alpha", "alpha", 1) + " tail" * chance.randint(0, 3) for t in base for _ in range(6)]
    marks = [simhash.fingerprint(t) for t in texts]
    roots = brute_components(marks, 3)
    expected = {i: min(j for j, r in enumerate(roots) if r == roots[i]) for i in range(len(texts))}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == expected and len(set(expected.values())) < len(texts)


def test_close_fingerprints_always_meet(spark):
    chance = random.Random(5)
    marks = [chance.getrandbits(63) for _ in range(60)]
    near = [m ^ sum(1 << b for b in chance.sample(range(63), n % 5)) for n, m in enumerate(marks)]
    values = sorted(set(marks + near))
    expected = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert {tuple(r) for r in pairs.collect()} == expected


def test_components_of_a_long_chain(spark):
    edges = spark.range(400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("select 900L, 901L"))
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert len(roots) == 403 and len({roots[i] for i in range(401)}) == 1 and roots[900] == roots[901] != roots[0]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.duplicates(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
