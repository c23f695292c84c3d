"""Vector codes, whitening and language identification against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from bookingpulse.llm import language_id, vector_codes, whitening

NAN, INF = float("nan"), float("inf")


def invented_vectors(n=400, size=8, seed=5):
    """Clustered vectors with repeated rows, equal ids, a null id and unusable rows."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(12)]
    rows = [(i, [c + rng.gauss(0, 0.05) for c in centres[i % 12]], i % 3 or None, "x", 1) for i in range(n)]
    rows += [rows[3], rows[3], (7, rows[9][1], 1, None, None), (None, rows[9][1], None, "y", 2)]
    zero = [0.0] * size
    return rows + [(n, None, 1, "x", 1), (n + 1, [*zero[1:], None], 1, "x", 1), (n + 2, [NAN, *zero[1:]], 1, "x", 1),
                   (n + 3, [INF, *zero[1:]], 1, "x", 1), (n + 4, [], 1, "x", 1), (n + 5, [0.5], 1, "x", 1)]


@pytest.fixture(scope="module")
def vectors(spark):
    # "row" and "x" are names that the operators use inside
    return spark.createDataFrame(invented_vectors(), "vec_id long, embedding array<float>, label int, row string, x int")


def usable_rows(size=8):
    def fine(v):
        return v is not None and len(v) == size and all(c is not None and math.isfinite(c) for c in v)

    return [(r[0], [float(np.float32(c)) for c in r[1]], r[2]) for r in invented_vectors() if fine(r[1])]


def plain_codes(rows, parts, entries, rounds):
    """Every part compared with every entry in each round."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    x = np.array([[math.floor(1024 * c) for c in v] for _, v, _ in rows]).reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        squares = ((x[:, :, None] - books[None]) ** 2).sum(3)
        code = squares.argmin(2)
        for p in range(parts if turn < rounds else 0):
            for e in set(code[:, p]):
                mine = x[code[:, p] == e, p]
                books[p, e] = mine.sum(0) // len(mine)
    return sorted((str(r[0]), tuple(c), int(s.min(1).sum())) for r, c, s in zip(rows, code.tolist(), squares)), books


@pytest.mark.parametrize("parts,entries,closest", [(4, 32, 3), (2, 8, 2), (1, 100, 8), (8, 1000, 4)])
def test_codes_equal_full_comparison(vectors, parts, entries, closest):
    coded, books = vector_codes.vector_codes(vectors, parts=parts, entries=entries, closest=closest)
    found = sorted((str(r["row"]["vec_id"]), tuple(r["code"]), r["error"]) for r in coded.collect())
    expected, plain = plain_codes(usable_rows(), parts, entries, 4)
    assert (books == plain).all()
    assert found == expected


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(1)
    centres = rng.integers(-900, 900, (40, 16))
    parts = centres[rng.integers(0, 40, 3000)] + rng.integers(-20, 20, (3000, 16))
    near, low, _ = vector_codes.full_search(parts, centres, 4)
    moved = centres + rng.integers(-3, 3, centres.shape)
    shift = np.ceil(np.sqrt(((centres - moved) ** 2).sum(1))).astype(int)
    found = vector_codes.bounded_search(parts, moved, shift, near, low)
    assert (found[0][:, 0] == ((parts[:, None] - moved) ** 2).sum(2).argmin(1)).all()
    assert (found[3] == 1).mean() > 0.95


def test_registered_codes(spark, vectors, tmp_path):
    wide = spark.createDataFrame([(r[0], r[1], r[2]) for r in usable_rows()], "vec_id long, embedding array<float>, label int")
    wide.write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    expected, books = plain_codes(usable_rows(), 4, 256, 4)
    assert sorted((str(r["vec_id"]), r["code"], r["error"]) for r in rows) == [(i, bytes(c).hex(), e) for i, c, e in expected]
    assert {r["codebooks_sha256"] for r in rows} == {hashlib.sha256(",".join(str(v) for v in books.reshape(-1)).encode()).hexdigest()}
    assert sum({r["label_error"] for r in rows}) == sum(e for _, _, e in expected)


def test_whole_codebooks_of_few_or_no_vectors(spark, vectors):
    coded, books = vector_codes.vector_codes(vectors.limit(0))
    assert coded.count() == 0 and books.size == 0
    coded, _ = vector_codes.vector_codes(vectors.where("vec_id = 3"))
    assert {(tuple(r["code"]), r["error"]) for r in coded.collect()} == {((0, 0, 0, 0), 0)}


@pytest.mark.parametrize("top", [1, 9, 1 << 26])
def test_cross_products_are_exact(top):
    values = np.random.default_rng(top).integers(-top, top + 1, (333, 7))
    values[:, 2] = 5
    assert (whitening.cross_products(values) == values.astype(object).T @ values.astype(object)).all()


def test_whitening_equals_plain_covariance(vectors):
    rows, fit, error = whitening.whitened(vectors, components=5)
    usable = usable_rows()
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v, _ in usable])
    different = np.array(sorted(set(map(tuple, x))))
    n, sums = len(different), different.sum(0)
    assert fit.n == n and error < 1e-9
    covariance = np.cov(different.T - 1_000_000, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert np.allclose(fit.values, values)
    assert np.allclose(fit.vectors.T @ covariance @ fit.vectors, np.diag(values), atol=1e-8)
    expected = np.abs((x - sums / n) @ fit.vectors[:, :5] / np.sqrt(values[:5]))
    found = sorted((str(r["row"]["vec_id"]), r["deviation"], *(round(abs(w), 6) for w in r["whitened"])) for r in rows.collect())
    assert found == sorted((str(u[0]), int(((n * v - sums) ** 2).sum()), *(round(w, 6) for w in e)) for u, v, e in zip(usable, x, expected))


def test_whitening_without_variance_or_rows(spark, vectors, tmp_path):
    rows, fit, error = whitening.whitened(vectors.where("vec_id = 3"), components=2)
    assert {(r["deviation"], tuple(r["whitened"])) for r in rows.collect()} == {(0, (None, None))} and (fit.n, error) == (1, None)
    vectors.limit(0).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitening.embeddings_whitened(spark, str(tmp_path))
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.count() == 0


def invented_language(seed, n):
    """Texts of made-up words over syllables that differ by language."""
    rng = random.Random(seed)
    syllables = {"aa": ["ba", "lo", "mi", "ten"], "bb": ["ksh", "ur", "zöm", "igg"]}[["aa", "bb"][seed % 2]]
    return [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(30)) for _ in range(n)]


def test_language_by_words_then_n_grams(spark):
    labelled = [(t, "aa") for t in invented_language(0, 60)] + [(t, "bb") for t in invented_language(1, 40)]
    labelled += [(None, "aa"), ("bababa", None), ("", "bb")]
    model = language_id.fit_languages(spark.createDataFrame(labelled, "text string, lang string"), known=60)
    assert model.languages == ["aa", "bb"] and len(model.levels[0].keys) <= 60
    texts = {"Lotenmi BALO": "aa", "igg!ksh": "bb", "ZÖM": "bb", "tenlomibamilotenba": "aa", "urzömiggurkshur": "bb", "": "und", "12 # 3": "und",
             "lo " * 300_000: "aa", "миру": "aa"}  # the last has no known n-gram: the more frequent language
    rows = spark.createDataFrame([*texts.items(), (None, "und")], "text string, expected string")
    for r in rows.select("text", "expected", language_id.language("text", model, spark).alias("found")).collect():
        assert r["found"]["lang"] == r["expected"], (r["text"] or "")[:30]
        assert 0 <= r["found"]["score"] <= 1


def test_backing_off_tries_shorter_n_grams(spark):
    labelled = spark.createDataFrame([("abcdef", "aa"), ("xyz", "bb")], "text string, lang string")
    model = language_id.fit_languages(labelled)
    block = next(language_id.text_blocks(language_id.pa.array(["abcdef xabcdx"]), language_id.LETTERS))
    assert (model.levels[0].find(block.word) >= 0).tolist() == [True, False]
    found = language_id.positions(block, np.array([1]))
    known = {size: (level.find(found.grams(size, np.arange(6))[1]) >= 0).any() for size, level in zip(language_id.SIZES, model.levels[1:])}
    assert known == {5: False, 4: False, 3: True, 2: True, 1: True}  # "bcd" is inside both words, "abcd" starts only one


def test_nothing_learned(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.fit_languages(empty.select("text", "lang"))
    assert spark.createDataFrame([("a word",)], "text string").select(language_id.language("text", model, spark)).first()[0]["lang"] == "und"
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    assert language_id.document_languages(spark, str(tmp_path)).count() == 0


def test_held_out_languages(spark, data_root):
    folder = str(data_root / "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    found = language_id.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count() > 100
