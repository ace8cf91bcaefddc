"""Token groups and pair counts against a plain walk over both token lists."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from levylens.llm import alignment

TEXTS = [None, "", " ", "a", "Hello World! it's 42", "é ́x  y z\x1cq ΑΣ ς 漢字かな 😀", "<|endoftext|> a<s></s><unk>", "▁x kept as it is?",
         "a  b\n\n\tc   ", "x" * 50_000, "ha " * 4000, " " * 300 + "end"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def plain_groups(text, tokenizers):
    (a,), (b,) = tokenizers([text])
    ends = [np.cumsum([len(known[i]) for i in ids]).tolist() for known, ids in zip(tokenizers.token_bytes, (a, b))]
    groups, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        i_next, j_next = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((a[i:i_next], b[j:j_next]))
        i, j = i_next, j_next
    assert i == len(a) and j == len(b)
    return groups


@pytest.mark.parametrize("block", [500, 4 << 20])
def test_documents_match_a_plain_walk(spark, files, block):
    rng = random.Random(5)
    words = ["the", "tokenizer", "straße", "unaligned", "naïve", "1234567", "(x)", "\n", "漢字", "zzz"]
    texts = [*TEXTS, *(" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(40)), TEXTS[4], TEXTS[4]]
    data = [*enumerate(texts), (None, "no id"), (4, texts[4])]
    tokenizers = alignment.Tokenizers(*files)
    groups = [plain_groups(text, tokenizers) for _, text in data]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    docs = Counter(pair for found in links for pair in found)
    most = {}
    for (x, _), n in docs.items():
        most[x] = max(n, most.get(x, 0))
    want = []
    for (doc, _), g, found in zip(data, groups, links):
        told = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        want.append((doc, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(found.values()),
                     hashlib.sha256(told.encode()).hexdigest() if g else "",
                     sum(n for pair, n in found.items() if docs[pair] == most[pair[0]]), sum(n * docs[pair] for pair, n in found.items())))
    frame = spark.createDataFrame([(*row, 1, "x") for row in data], "doc_id long, text string, n_a int, links string").repartition(3)
    got = [tuple(r) for r in alignment.align(frame, *files, block_bytes=block).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert [w[1] > 0 for w in want[:4]] == [False, False, True, True] and want[7][1] == 0


def test_ids_equal_those_of_the_full_tokenizer(files):
    full = Tokenizer.from_file(os.path.join(os.path.dirname(files[0]), "byte_bpe_50k.json"))
    full.encode_special_tokens = True
    texts = [" " + t for t in TEXTS if t] + [f"a{chr(c)}b {chr(c)}1 {chr(c)}{chr(c)}" for c in range(1, 0x3000, 7)]
    own = alignment.Tokenizers(*files).byte_level
    assert [own.encode_ordinary(t) for t in texts] == [e.ids for e in full.encode_batch(texts, add_special_tokens=False)]


def test_empty_table(spark, files):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
