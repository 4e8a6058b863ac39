"""Joins, searches and archives against brute-force versions, on rows made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewire.llm import archive, hamming_search, hash_forest, shingle_join


def shingles(text, words=3):
    found = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def test_similar_documents_and_their_groups(spark):
    rng = random.Random(3)
    rows = [(1, None), (2, ""), (3, "a"), (4, " A\n"), (5, "a b"), (6, "x y z")]
    for size in (9, 12, 20, 60, 200):
        for _ in range(6):
            base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
            for _ in range(6):
                copy = list(base)
                for _ in range(rng.choice([0, 1, size // 40])):
                    copy[rng.randrange(size)] = f"x{rng.randrange(10**6)}"
                rows.append((len(rows) + 1, " ".join(copy[rng.randrange(2) :])))
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.join_similar(docs, block=4).collect()}
    assert got == {rows[i][0]: (len(sets[i]), rows[group[i]][0]) for i in range(len(rows))}
    assert not shingle_join.join_similar(docs.where("false")).collect()


def plain_groups(rows, percent):
    """The smallest id that each row is linked with, by comparing all pairs."""
    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {rows[i][0]: rows[group[i]][0] for i in range(len(rows))}


@pytest.mark.parametrize("percent", [50, 90])
def test_exact_join_of_large_and_small_sets(spark, percent):
    # Made-up words; copies that differ as much as a link allows, or a little more.
    rng, rows = random.Random(percent), []
    for size in (8, 15, 40, 1200):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size + 2)]
        rows.append((len(rows), " ".join(base)))
        for part in (0.8, 1, 1.2):
            left = round(size * (1 - (100 - percent) / 100 * part))
            rows.append((len(rows), " ".join(base[: left + 2])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in shingle_join.join_similar(docs, percent=percent, exact=True).collect()}
    assert got == plain_groups(rows, percent)
    assert {r.doc_id: r.component_id for r in shingle_join.join_similar(docs, percent=percent).collect()} == got


def test_texts_that_share_passages_do_not_chain_into_one_group(spark, monkeypatch):
    # Made-up words: each text shares two of its three passages with the next one.
    passages = [" ".join(f"w{i}x{j}" for j in range(120)) for i in range(62)]
    rows = [(i, " ".join(passages[i : i + 3])) for i in range(60)] + [(100, " ".join(passages[7:10]) + " more")]
    kept, stored = {}, shingle_join.stored
    monkeypatch.setattr(shingle_join, "stored", lambda df, name: kept.setdefault(name, stored(df, name)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = shingle_join.join_similar(docs, words=5, percent=80)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: 7 if i == 100 else i for i, _ in rows}
    assert max(r["count"] for r in kept["groups"].groupBy("root").count().collect()) < 10


def test_rows_that_share_an_id_keep_their_own_texts(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, None), (1, long), (1, "quite another text"), (2, long + " x"), (3, long), (None, long), (None, None)]
    found = shingle_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [
        (0, 0, 0), (0, 58, 0), (1, 0, 1), (1, 1, 1), (1, 58, 1), (2, 59, 1), (3, 58, 1)
    ]


def test_short_texts_have_the_same_shingles_alone_and_among_others():
    texts = [" ".join("abcdef"[:n]) for n in range(7)]
    with np.errstate(over="ignore"):
        alone = [shingle_join.shingle_sets([text], 5)[0].tolist() for text in texts]
        together = [found.tolist() for found in shingle_join.shingle_sets(texts, 5)]
    assert alone == together
    assert [len(found) for found in alone] == [len(shingles(text, 5)) for text in texts]


def test_hamming_search_is_exact(spark):
    codes = np.random.default_rng(2).integers(-(2**63), 2**63, 600)
    codes[100:140] = codes[0]
    table = spark.createDataFrame([*((i, int(c)) for i, c in enumerate(codes)), (None, 1), (900, None)], "id long, code long")
    got = hamming_search.nearest_codes(table, table.where("id % 50 = 0"), k=7, rows=200).collect()
    for q in range(0, 600, 50):
        far = np.bitwise_count((codes ^ codes[q]).view(np.uint64))
        best = sorted((int(d), i) for i, d in enumerate(far) if i != q)[:7]
        assert [(r.distance, r.id) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == best


def test_hash_forest_finds_most_neighbours(spark):
    vectors = np.random.default_rng(4).normal(size=(1500, 24)) * np.linspace(0.5, 2, 1500)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 24), (2020, [float("nan")] * 24), (2040, [None] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = hash_forest.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10, rows=800).collect()
    assert {r.query_id for r in got} == set(range(0, 1500, 20))
    hits = 0
    for q in range(0, 1500, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        found = [r for r in got if r.query_id == q]
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in found)
        hits += len({r.vec_id for r in found} & set(np.argsort(-scores)[:10].tolist()))
    assert hits / 750 > 0.9


def test_hash_forest_looks_at_few_of_many_clusters(spark):
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(60, 24)), 50, axis=0) + rng.normal(size=(3000, 24)) * 0.2
    vectors[:1000:2] = vectors[0]  # one vector many times
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, value array<double>")
    queries = table.where("id % 20 = 0")
    got = hash_forest.nearest_vectors(table, queries, k=10, rows=100, id_col="id", vector_col="value").collect()
    hits = 0
    for q in range(0, 3000, 20):
        scores = (vectors * vectors[q]).sum(1)
        scores[q] = -np.inf
        found = [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q]
        assert len(found) == 10 and found == sorted(found, key=lambda r: (-r[1], r[0]))
        hits += len({i for i, _ in found} & set(np.lexsort((np.arange(3000), -scores))[:10].tolist()))
    assert hits / 1500 > 0.9

    planes = hash_forest.Hyperplanes(float(np.sqrt((vectors**2).sum(1).max())), vectors, 8)
    rows, asked = planes.add_hashes(table, asks=False).cache(), planes.add_hashes(queries, asks=True).cache()
    enough = hash_forest.measured_need(rows, asked.where("id > 1000"), 10, 0.95)
    ends = hash_forest.query_nodes(rows, asked.where("id > 1000"), 8, enough)
    looked_at = ends.groupBy("id").sum("rows").agg({"sum(rows)": "avg"}).first()[0]
    assert looked_at < 3000 / 3  # even if no tree met the same row twice


def test_hash_forest_of_few_vectors(spark):
    table = spark.createDataFrame([(20, [1.0, 0.0]), (21, [0.5, 0.0]), (40, [0.0, 2.0])], "vec_id long, embedding array<double>")
    got = hash_forest.nearest_vectors(table, table.where("vec_id % 20 = 0")).collect()
    assert sorted(map(tuple, got)) == [(20, 1, 21, 0.5), (20, 2, 40, 0.0), (40, 1, 20, 0.0), (40, 2, 21, 0.0)]
    assert not hash_forest.nearest_vectors(table.where("vec_id = 20"), table.where("vec_id = 20")).collect()
    assert not hash_forest.nearest_vectors(table, table.where("false")).collect()
    assert not hash_forest.nearest_vectors(table.where("false"), table).collect()


def test_archives_give_back_every_page(spark):
    page = "<p>é</p>\r\n\r\n" * 200
    rows = [(1, "http://a/ b", page), (2, None, page), (3, "http://c/", page), (4, "http://d/", "small"), (5, "http://e/", "small"), (6, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index, folder = archive.archive_pages(pages)
    got = {r.page_id: r for r in archive.read_records(index, folder).collect()}
    assert len(got) == 6
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = page_id in (1, 2)
        assert got[page_id].refers_to == (3 if revisit else None)
        assert got[page_id].payload == (None if revisit else html or "")
    size = index.agg({"length": "sum"}).first()[0]
    assert archive.read_records(index, folder, task_bytes=size // 3).rdd.getNumPartitions() >= 3
    assert not archive.read_records(index.where("false"), folder).collect()


def test_a_changed_payload_is_noticed():
    row = {"page_id": 1, "url": "u", "html": "text", "record_type": "response", "refers_to": None, "payload_bytes": 4}
    digest = hashlib.sha1(b"text").hexdigest()
    assert archive.parse_record(archive.record_bytes(row | {"payload_digest": digest}))["payload"] == "text"
    with pytest.raises(ValueError, match="page 1 is damaged"):
        archive.parse_record(archive.record_bytes(row | {"payload_digest": digest, "html": "texT"}))


def test_few_rows_leave_the_tasks_for_a_sample(spark):
    table = spark.range(0, 20_000, numPartitions=8).withColumn("value", F.array(F.lit(1.0)))
    assert 100 <= hash_forest.first_places(table, 100).count() < 400
    assert hash_forest.few_of(table, 100) == table.orderBy(F.xxhash64("id"), "id").limit(100).collect()
    assert len(hash_forest.few_of(table.limit(50), 100)) == 50
