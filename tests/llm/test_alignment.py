import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from geotrend.llm import alignment
from geotrend.llm.tokens import Vocabulary


def test_links_match_a_comparison_of_all_tokens(spark, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    monkeypatch.setattr(alignment, "LANE", 16)
    a, b = Vocabulary.read(os.path.join(folder, "byte_bpe_50k.json")), alignment.Pieces.read(os.path.join(folder, "piece_bpe_32k.model"))
    chance = random.Random(4)
    odd = [None, "", " ", "a  b", " a ", "tail \n", "ünï cödé", "x　 y", "日本語 text 👍🏽", "▁ low", "a▁b", "<|endoftext|> <s>", "\x00", "don't\t\tgo", "word " * 3000]
    texts = odd + odd[:4] + [" ".join("".join(chance.choices("aeioubcdfgl", k=chance.randint(1, 9))) for _ in range(chance.randint(1, 200))) for _ in range(60)]
    of_a, spelled_b = {i: token for token, i in a.ranks.items()}, b.spelled.to_pylist()

    def ends(tokens):
        total, out = 0, []
        for token in tokens:
            out.append((total, total + len(token)))
            total += len(token)
        return out, b"".join(tokens)

    documents, linked = [], Counter()
    for text in texts:
        ids_a, ids_b = (tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        (at_a, bytes_a), (at_b, bytes_b) = ends([of_a[i] for i in ids_a]), ends([spelled_b[i] for i in ids_b])
        if not text or not bytes_a == bytes_b == (" " + text).encode():
            ids_a, ids_b, at_a, at_b = [], [], [], []
        links, first = [], 0
        for i, (start, end) in enumerate(at_a):
            while first < len(at_b) and at_b[first][1] <= start:
                first += 1
            j = first
            while j < len(at_b) and at_b[j][0] < end:
                links.append((ids_a[i], ids_b[j]))
                j += 1
        cuts = sorted({e for _, e in at_a} & {e for _, e in at_b})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, at) if s >= start and e <= cut) for ids, at in ((ids_a, at_a), (ids_b, at_b))))
            start = cut
        documents.append((ids_a, ids_b, groups, links))
        linked.update(links)
    highest = Counter()
    for (_, j), n in linked.items():
        highest[j] = max(highest[j], n)
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, chunk int").repartition(3)
    found = {r.doc_id: r for r in alignment.aligned(table, a, b).collect()}
    assert len(found) == len(texts)
    for i, (ids_a, ids_b, groups, links) in enumerate(documents):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(ids_a), len(ids_b), len(groups), len(links)), texts[i]
        assert r.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        assert r.count_sum == sum(linked[k] for k in links) and r.n_best == sum(linked[k] == highest[k[1]] for k in links)
    assert alignment.aligned(table.limit(0), a, b).count() == 0
