"""Token alignment, token counts and whitening against direct calculations.

The texts and vectors are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from emporia.llm import queries
from emporia.llm.cross_tokens import align_tokens, link_scores, merge_pieces, token_bytes
from emporia.llm.subwords import load_vocabulary
from emporia.llm.token_counts import count_column
from emporia.llm.whitening import fixed_point, leading_pairs, whiten_rows

ODD_TEXTS = [None, "", " ", "a", "  a  b \n", "x ▁ y", "a <|endoftext|> b<s>", "\x00\x1c z", "é中文 ❤" * 40, "w" * 5000, "end ", "a  b", "don't"]


def _texts(n: int = 150) -> list[str | None]:
    rng = random.Random(3)
    made = ["".join(rng.choice(["the", "ing", " ", " ", "\n", "é", "中", "'s", "7", ".", "Qx"]) for _ in range(rng.randrange(60))) for _ in range(n)]
    return [*ODD_TEXTS, *made, *made[:20]]


@pytest.fixture(scope="module")
def files():
    return queries.tokenizer_file(), queries.tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def libraries(files):
    a = tokenizers.Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=files[1])


def _spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return [(end - len(t), end) for end, t in zip(ends, tokens)]


def _aligned(text: str | None, a, b) -> tuple[int, int, str, list]:
    """Groups and links of a text, from all pairs of tokens."""
    data = f" {text}".encode()
    a_ids, b_ids = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
    names = token_bytes(a.get_vocab())
    pieces = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not text or b"".join(names[i] for i in a_ids) != data or b"".join(pieces) != data:
        return 0, 0, "", []
    a_spans, b_spans = _spans([names[i] for i in a_ids]), _spans(pieces)
    links = [(i, j) for i, (s, e) in zip(a_ids, a_spans) for j, (t, f) in zip(b_ids, b_spans) if s < f and t < e]
    groups, start = [], 0
    for end in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
        inside = lambda ids, spans: ",".join(str(i) for i, (s, e) in zip(ids, spans) if start <= s and e <= end)
        groups.append(inside(a_ids, a_spans) + "|" + inside(b_ids, b_spans))
        start = end
    return len(a_ids), len(b_ids), ";".join(groups), links


def test_alignment_and_link_counts_equal_all_pairs(spark, files, libraries):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("row", F.lit("kept")).repartition(3)
    want = [_aligned(text, *libraries) for text in texts]
    counts = Counter(link for *_, links in want for link in set(links))
    highest = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    got = link_scores(align_tokens(docs, "text", *files).select("doc_id", "row", "aligned.*")).orderBy("doc_id").collect()
    assert len(got) == len(texts) and {r["row"] for r in got} == {"kept"}
    for r, (n_a, n_b, groups, links) in zip(got, want):
        assert (r["n_a"], r["n_b"], r["groups"], r["n_links"]) == (n_a, n_b, groups, len(links))
        assert r["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert r["count_sum"] == sum(counts[link] for link in links)
        assert r["n_best"] == sum(counts[link] == highest[link[0]] for link in links)


def test_pieces_of_any_length_give_the_same_merge():
    rng = np.random.default_rng(2)
    a, b = (np.append(np.flatnonzero(rng.random(3000) < share), 3000) for share in (0.3, 0.6))
    whole = merge_pieces(a, b, 10_000)
    for piece in (1, 7, 256):
        assert all(np.array_equal(x, y) for x, y in zip(merge_pieces(a, b, piece), whole))
    assert whole[2].max() + 1 == len(np.intersect1d(a, b))


def test_token_counts_equal_the_library(spark, files):
    texts = _texts()
    library = tokenizers.Tokenizer.from_file(files[0])
    want = [None if t is None else len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = docs.select("doc_id", count_column(spark, F.col("text"), load_vocabulary(files[0])).alias("n")).orderBy("doc_id").collect()
    assert [r["n"] for r in got] == want


def test_digests_of_the_token_queries(spark, tmp_path, libraries):
    texts = _texts(20)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    aligned = {r["doc_id"]: r for r in queries.aligned_tokenizers(spark, str(tmp_path)).collect()}
    counted = {r["doc_id"]: r for r in queries.counted_tokens(spark, str(tmp_path)).collect()}
    for k, text in enumerate(texts):
        groups = _aligned(text, *libraries)[2]
        assert aligned[k]["groups_sha256"] == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert counted[k]["n_bytes"] == len((text or "").encode()) and counted[k]["over_limit"] == (counted[k]["n_tokens"] > 512)


@pytest.mark.parametrize("matrix", [np.diag([3.0, 3, 3, 1, 0, 0]), np.ones((4, 4)), np.zeros((2, 2)), np.array([[2.0]]),
                                    np.cov(np.random.default_rng(0).standard_normal((40, 60)))])
def test_leading_pairs_of_simple_repeated_and_absent_eigenvalues(matrix):
    values, vectors = leading_pairs(matrix, 8)
    true = np.linalg.eigvalsh(matrix)[::-1]
    assert len(values) == min(8, (true > 1e-9).sum()) and np.allclose(values, true[:len(values)], rtol=1e-13)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)
    assert np.allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-13)


def test_whitened_vectors_with_odd_rows(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((90, 6)).astype(np.float32) * [5, 3, 2, 1, 1, 0]
    x[50:80] = x[3]  # copies
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    odd = [(100, None), (101, [float("nan")] * 6), (102, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (103, [1.0]), (104, []), (105, [float("inf")] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    steps = table.select("vec_id", F.lit("x").alias("whitening"), fixed_point(F.col("embedding"), 64, 1_000_000).alias("steps"))
    got = whiten_rows(steps, "steps").toPandas()
    whole = np.floor(64 * x.astype(np.float32).astype(float)).astype(int) + 1_000_000
    assert sorted(got.vec_id.unique()) == list(range(90)) and got.component.max() == 5 and set(got.n) == {90} and set(got.whitening) == {"x"}
    exact = ((90 * whole - whole.sum(0)) ** 2).sum(1)
    assert all(exact[i] == d for i, d in zip(got.vec_id, got.deviation))
    z = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.cov(z.T, bias=True) - np.eye(5)).max() < 1e-12 and got.identity_error.max() < 1e-12
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    want = (whole - whole.mean(0)) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs(z), np.abs(want), atol=1e-8)
    assert np.allclose(got.explained[:5], values[::-1][:5] / values.sum())
    for few in (table.where("vec_id = 7"), table.where("vec_id > 99"), table.limit(0)):
        assert whiten_rows(few.select("vec_id", fixed_point(F.col("embedding"), 64).alias("steps")), "steps").collect() == []
