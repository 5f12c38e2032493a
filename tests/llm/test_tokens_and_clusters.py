"""Token files, token links and clusters against plain versions, on small rows made up for these tests."""

import os
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tarmac.llm.byte_vocabulary import byte_letters
from tarmac.llm.centroid_clusters import cluster_vectors
from tarmac.llm.corpus_queries import byte_and_piece_tokenizers, byte_tokenizer, piece_model
from tarmac.llm.token_files import WaveletMatrix, find_token, read_documents, write_token_files
from tarmac.llm.token_links import link_tokens

ODD = [None, "", " ", "  ", "a", "word ", " word", "two\n\nlines \t x", "<|endoftext|> </s>", "é\u00a0 日本 🤖 =-", "▁ mark", "don't 1234 5", "x" * 3000, "a" + " " * 90]


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(4)
    letters = list("ab the lo  .,12日🤖éß\n=-²\0\t ")
    texts = ODD + ["".join(rng.choice(letters, 60)) for _ in range(300)] + ["same text"] * 20
    rows = [(i * 3 % 331 if i else None, t, 1, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, pairs string").repartition(5)


def test_wavelet_matrix_answers_like_a_list():
    values = np.random.default_rng(1).integers(0, 700, 3000)
    matrix = WaveletMatrix.build(values.astype(np.uint32))
    assert (matrix.values() == values).all()
    assert [matrix[i] for i in range(0, 3000, 17)] == values[::17].tolist()
    for v in (0, 5, 699, 700, 5000):
        assert matrix.find(v).tolist() == np.flatnonzero(values == v).tolist()
        assert matrix.count(v, 100, 2500) == (values[100:2500] == v).sum()
    assert WaveletMatrix.build(np.empty(0, np.uint32)).find(0).size == 0


def test_token_files_hold_what_the_library_encodes(spark, docs):
    library = Tokenizer.from_file(byte_tokenizer())
    files = write_token_files(docs, byte_tokenizer(), end_id=2, shard_tokens=500)
    assert files.count() > 3
    want, places = [], Counter()
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids + [2]
        want.append((r.doc_id, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        places.update((r.doc_id, i) for i, token in enumerate(ids) if token == 220)
    found = read_documents(files).orderBy("start").collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter(want)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    names = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert names == sorted(names)
    assert Counter(map(tuple, find_token(files, 220).collect())) == places
    assert read_documents(write_token_files(docs.limit(0), byte_tokenizer(), end_id=2)).count() == 0


def plain_links(texts):
    """Groups and links of each text, token by token with both libraries."""
    from sentencepiece import SentencePieceProcessor

    a, b, letters = Tokenizer.from_file(byte_tokenizer()), SentencePieceProcessor(model_file=piece_model()), byte_letters()
    a.encode_special_tokens = True
    for text in texts:
        x, y = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        spelled = [bytes(letters[c] for c in a.id_to_token(i)) for i in x], [
            bytes.fromhex(b.id_to_piece(i)[3:5]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in y
        ]
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelled):
            yield 0, 0, [], ""
            continue
        ends = [dict(zip(np.cumsum([len(p) for p in s]).tolist(), range(1, len(s) + 1))) for s in spelled]
        cuts = [(0, 0), *((ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys()))]
        groups = [",".join(map(str, x[p:q])) + "|" + ",".join(map(str, y[r:s])) for (p, r), (q, s) in zip(cuts, cuts[1:])]
        yield len(x), len(y), [(x[q - 1], y[s - 1]) for q, s in cuts[1:]], sha256(";".join(groups).encode()).hexdigest()


def test_token_links_equal_a_plain_version(spark, docs):
    rows = docs.collect()
    plain = list(plain_links(r.text for r in rows))
    counts = Counter(link for _, _, links, _ in plain for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    want = Counter(
        (r.doc_id, n_a, n_b, len(links), len(links), digest, sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links))
        for r, (n_a, n_b, links, digest) in zip(rows, plain)
    )
    files = byte_tokenizer(), piece_model()
    linked = link_tokens(docs, lambda: byte_and_piece_tokenizers(*map(os.path.abspath, files)))
    assert linked.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert Counter(map(tuple, linked.collect())) == want
    assert link_tokens(docs.limit(0), lambda: byte_and_piece_tokenizers(*files)).count() == 0


def test_texts_without_spaces_before_cuts_are_encoded_whole():
    from tarmac.llm.stretch_codes import stretches

    parts, first = stretches(pa.array(["one two  three ", None, "", "\u00a0 x y"]))
    assert parts.to_pylist() == ["one", " two", "  three ", "\u00a0 x", " y"] and first.tolist() == [0, 3, 3, 3, 5]


def plain_clusters(points, centroids, rounds):
    def assign():
        square = ((points[:, None] - centroids[None]) ** 2).sum(2)
        return square.argmin(1), square.min(1)

    for _ in range(rounds):
        mine = assign()[0]
        centroids = np.array([points[mine == k].sum(0) // (mine == k).sum() if (mine == k).any() else c for k, c in enumerate(centroids)])
    return *assign(), centroids


@pytest.mark.parametrize("k,spread", [(1, 5), (7, 3), (40, 60), (12, 3000)])
def test_clusters_equal_a_plain_version(spark, k, spread):
    rng = np.random.default_rng(k)
    points = rng.integers(-spread, spread, (900, 4))
    points[:50] = points[0]
    rows = [(i if i else None, p.tolist(), "clash") for i, p in enumerate(points)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>, cluster string").repartition(4)
    # The last centroid is far away and stays without vectors.
    first = np.vstack([points[100 : 100 + k], np.full((1, 4), 9 * spread)])
    found, centroids = cluster_vectors(vectors, first, rounds=6)
    clusters, distance, want = plain_clusters(points, first, 6)
    assert (centroids == want).all()
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == {i or None: (c, d) for i, (c, d) in enumerate(zip(clusters, distance))}
    assert cluster_vectors(vectors.limit(0), first, 2)[0].count() == 0
    assert cluster_vectors(vectors, first[:0], 2)[0].count() == 0
