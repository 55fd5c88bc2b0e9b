"""Near copies, manifests and whitening against plain versions, on small invented rows and a test table."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from shopwright.llm import manifest, near_copies, whitening

WORDS = [hashlib.md5(str(i).encode()).hexdigest()[:6] for i in range(4000)]


def prose(start: int, count: int) -> str:
    return " ".join(WORDS[start : start + count])


def plain_fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[tuple[int, int]], most: int) -> dict[int, int]:
    found = {i: i for i, _ in prints}
    values = np.array([p for _, p in prints], "u8")
    ids = np.array([i for i, _ in prints])
    links = [(int(ids[k]), int(x)) for k in range(len(values)) for x in ids[np.bitwise_count(values ^ values[k]) <= most]]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def assert_near_copies(docs):
    rows = docs.select("doc_id", "text").collect()
    prints = [(r.doc_id, plain_fingerprint(r.text)) for r in rows]
    expected = plain_components(prints, near_copies.MOST_BITS)
    found = near_copies.near_copies(docs).collect()
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == sorted((i, p, expected[i]) for i, p in prints)
    return expected


def test_near_copies_equal_comparing_all(spark, sf001):
    found = assert_near_copies(spark.read.parquet(f"{sf001}/documents.parquet"))
    assert len(set(found.values())) < len(found)


def test_near_copies_of_odd_texts(spark):
    # A family whose members differ in a few words each, exact copies, and texts without words.
    base = prose(0, 400).split()
    family = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 400, 2)]
    texts = [*family, None, "", " \t", "one", "ONE", "a b c", "A B\tc", prose(900, 50), prose(900, 50), "x " * 30_000]
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, key long, fingerprint string")
    found = assert_near_copies(docs)
    assert len({found[i] for i in range(len(family))}) < 20
    assert near_copies.near_copies(docs.limit(0)).count() == 0
    assert near_copies.near_copies(docs.limit(3).union(docs.limit(3))).count() == 6


def test_rows_without_ids_keep_their_fingerprint(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "z"), (7, "a b c")], "doc_id long, text string")
    found = {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in near_copies.near_copies(docs).collect()}
    assert found == {(None, plain_fingerprint("a b c"), 7), (7, plain_fingerprint("a b c"), 7), (None, plain_fingerprint("z"), None)}


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row, text) -> str:
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_proofs(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and each leaf's siblings before and after it at each level."""
    paths, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for k, at in enumerate(places):
            run = nodes[at // 16 * 16 : at // 16 * 16 + 16]
            paths[k].append(("".join(run[: at % 16]), "".join(run[at % 16 + 1 :])))
            places[k] = at // 16
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def assert_proofs(docs):
    sources = defaultdict(list)
    for row in docs.select(*manifest.RECORD_COLUMNS).collect():
        sources[row.source].append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in order:
        rows = sorted(sources[name], key=lambda r: (r.doc_id is not None, r.doc_id or 0, plain_leaf(r, r.text)))
        trees[name] = rows, *plain_proofs([plain_leaf(r, r.text) for r in rows])
    root, above = plain_proofs([trees[name][1] for name in order])
    expected = set()
    for name, upper in zip(order, above, strict=True):
        rows, subroot, paths = trees[name]
        for row, path in zip(rows, paths, strict=True):
            expected.add((row.doc_id, plain_leaf(row, row.text), subroot, root, tuple(path + upper)))
    found = manifest.prove_records(docs).collect()
    assert {(r.doc_id, r.leaf, r.subroot, r.root, tuple((s.before, s.after) for s in r.path)) for r in found} == expected
    assert len(found) == sum(map(len, sources.values()))


RECORDS = "doc_id long, source string, lang string, n_chars int, text string, digest string"


def test_proofs_equal_plain_trees(spark):
    # Runs that end with one node, a source of one record, and nulls in every column.
    rows = [(i, ["a", "b", None][i % 3], "en", 3, f"Text {i}", "x") for i in range(300)]
    rows += [(1000 + i, "é", None, i, None, "x") for i in range(273)]
    rows += [(5000, "alone", "en", 1, "x" * 100_000, "x"), (None, "nameless", None, None, None, None), (None, "", None, None, "ñ", None), (7, "twice", "en", 1, "", "x"), (7, "twice", "en", 1, "", "x")]
    assert_proofs(spark.createDataFrame(rows, RECORDS))


def test_proofs_of_few_records(spark):
    one = spark.createDataFrame([(1, "a", "en", 1, "x", None)], RECORDS)
    assert_proofs(one)
    assert manifest.prove_records(one.limit(0)).count() == 0


def test_altered_records_fail_their_proof(spark, sf0001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = manifest.run_prove_records(spark, sf0001).collect()
    for row in found:
        text = docs[row.doc_id].text
        altered = zlib.crc32(str(row.doc_id).encode()) % 5 == 0 and text is not None and text != text.translate({c: c + 32 for c in range(65, 91)})
        assert row.verified is not altered
        assert (row.folded_root == row.root) is row.verified
    assert len(found) == len(docs) and len({r.verified for r in found}) == 2


def test_updates_keep_the_spectrum():
    rng = np.random.default_rng(3)
    rows = np.floor(rng.normal(size=(500, 12)) * rng.uniform(1, 90, 12)).astype("i8")
    rows[:, 5] = rows[:, 4]  # a direction without variance
    rows[:200, 7] = 0
    found = whitening.Spectrum(0, np.zeros(12, object), np.zeros(12), np.eye(12))
    for part in np.split(rows, [1, 3, 40, 300]):
        found = whitening.combine(found, whitening.add_rows(whitening.Spectrum(0, np.zeros(12, object), np.zeros(12), np.eye(12)), part))
    centred = rows - rows.mean(0)
    scatter = centred.T @ centred
    assert np.abs(found.vectors.T @ found.vectors - np.eye(12)).max() < 1e-9
    assert np.abs((found.vectors * found.values) @ found.vectors.T - scatter).max() < 1e-9 * scatter.max()


def check_whitened(found, vectors: dict[int, list[float]], components: int):
    rows = np.array([[int(np.floor(64 * float(c))) + 1_000_000 for c in v] for v in vectors.values()], object)
    n, total = len(rows), rows.sum(0)
    centred = ((n * rows - total) / n).astype(float)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    projected = centred @ axes / np.sqrt(values)
    place = {v: i for i, v in enumerate(vectors)}
    table = np.zeros((n, components))
    for r in found:
        i = place[r.vec_id]
        assert r.n == n and r.deviation == sum((n * x - s) ** 2 for x, s in zip(rows[i], total, strict=True))
        assert r.explained == pytest.approx(values[r.component - 1] * n / (centred**2).sum(), rel=1e-9) and r.identity_error < 1e-9
        table[i, r.component - 1] = r.whitened
    assert len(found) == n * components
    assert np.abs(table * np.sign((table * projected).sum(0)) - projected).max() < 1e-6


def test_whitening_equals_a_direct_decomposition(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet")
    kept = {r.vec_id: r.embedding for r in vectors.collect() if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)}
    check_whitened(whitening.whiten(vectors.repartition(20)).collect(), kept, 32)


def test_whitening_of_odd_vectors(spark):
    rng = np.random.default_rng(5)
    good = {i: [float(x) for x in rng.normal(size=3) * [1, 5, 1e3]] for i in range(60)}
    bad = [(100, None), (101, [1.0, None, 2.0]), (102, [float("nan")] * 3), (103, [float("inf"), 0.0, 0.0]), (104, [1.0]), (105, []), (106, [1e300, 0.0, 0.0])]
    rows = [(i, v, 0) for i, v in [*good.items(), *bad]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int")
    check_whitened(whitening.whiten(vectors).collect(), good, 3)
    assert whitening.whiten(vectors.where("vec_id >= 105")).count() == 0
    assert whitening.whiten(vectors.where("vec_id = 1").union(vectors.where("vec_id = 1"))).count() == 0
    flat = spark.createDataFrame([(i, [float(i), 1.0, 2.0 * i]) for i in range(9)], "vec_id long, embedding array<double>")
    assert {r.component for r in whitening.whiten(flat).collect()} == {1}


def test_near_copies_join_without_the_driver(spark, no_broadcasts):
    # Invented texts: copies, near copies and one that is alone.
    texts = [prose(0, 300), prose(0, 300), prose(0, 299), prose(1000, 300)]
    assert_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
