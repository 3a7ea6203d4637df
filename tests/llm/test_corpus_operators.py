"""Packing, mixing, sharding, near duplicates and vector search against plain versions on small made-up rows."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from effortlens.llm import components, frames, jobs, mixing, near_duplicates, packing, sharding, vector_search
from effortlens.llm.jobs import rank_file


def test_pieces_give_back_the_tokenizers_ids(spark, odd_documents):
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    marked = [(50, "one<|endoftext|>two <|endoftext|>\n<|endoftext|><|endoftext"), (51, "<|endoftext|>")]
    docs = odd_documents.dropDuplicates(["doc_id"]).select("doc_id", "text").union(spark.createDataFrame(marked, "doc_id long, text string"))
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs.repartition(2), rank_file(), length=128, window=4, special_tokens=jobs.special_tokens()).collect():
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist(), r["doc_tokens"]))
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for row in docs.collect():
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids + [0]
        parts = sorted(pieces[row["doc_id"]])
        assert [i for _, part, _ in parts for i in part] == ids and {n for *_, n in parts} == {len(ids)}
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 128 or at & (at - 1) == 0
    assert packing.pack_documents(docs.limit(0), rank_file()).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a"] * 6 + ["b", "c", "d", None]), rng.randint(1, 50)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix_sources(docs, block_rows=500).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * len(r["turns"])
        targets[r["source"]] = r["target"]
    # Targets by handing out the rest again and again until no source is above its cap.
    weights, level = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2])), {}
    while True:
        free = [s for s in weights if s not in level]
        rest = 1.5 * sum(sizes.values()) - sum(level.values())
        share = {s: rest * weights[s] / sum(weights[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 2 * sizes[s]]
        level |= {s: 2.0 * sizes[s] for s in over} if over else share
        if not over:
            break
    assert targets == pytest.approx(level)
    assert all(abs(taken[s] - targets[s]) <= 200 for s in targets)
    assert len(got) == 6000 and max(len(r["turns"]) for r in got) <= 2
    again = mixing.mix_sources(docs.repartition(5), block_rows=500).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_mix_handles_odd_rows(documents, odd_documents):
    mixed = mixing.mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns and mixed.count() > 0
    assert mixing.mixed_documents(odd_documents.limit(0)).count() == 0
    nameless = documents([(None, f"text {i}", "en", "a") for i in range(9)])
    assert {r["text"] for r in mixing.mixed_documents(nameless).collect()} == {f"text {i}" for i in range(9)}


def test_mix_has_each_document_at_its_finish_times(spark, documents):
    rng = random.Random(8)
    rows = [(i if i % 9 else None, " ".join("w" * rng.randrange(12)), "en", rng.choice(["a", "a", "a", "b", None])) for i in range(900)]
    rows += [(5000, "same row", "en", "a")] * 40 + [(6000 + i, None, "en", "blank") for i in range(300)]
    docs = documents(rows)
    turns = mixing.document_turns(docs, block_rows=50).cache()
    want = Counter((r["row_key"], round(t, 9)) for r in turns.collect() for t in r["turns"])
    mix = mixing.in_turn(docs, turns, range_rows=70)
    got = [(r["range"], r["turn"], r["row_key"]) for r in mix.collect()]
    assert Counter((key, round(turn, 9)) for _, turn, key in got) == want
    spans = defaultdict(list)
    for number, turn, _ in got:
        spans[number].append(turn)
    assert len(spans) > 10 and all(s == sorted(s) for s in spans.values())
    ordered = [spans[k] for k in sorted(spans)]
    assert all(a[-1] <= b[0] for a, b in zip(ordered, ordered[1:])) and max(map(len, ordered)) < 250


def test_budget_search_sorts_each_finish_time_once(spark, monkeypatch):
    turns = spark.range(5000).selectExpr("if(id < 4990, 0, 10) as size", "if(id < 4990, 1.0D, 1.0D + (id - 4989) / 100) as finish")
    sorted_rows = []
    agg = type(turns).agg

    def counted(df, *columns):
        if "through" in df.columns:
            sorted_rows.append(df.count())
        return agg(df, *columns)

    monkeypatch.setattr(type(turns), "agg", counted)
    assert mixing.last_finish(turns, 55.0, 2) == pytest.approx(1.05)
    assert sorted_rows == [6]


def test_words_taken_are_those_of_a_written_mix(spark, documents, tmp_path, monkeypatch):
    docs = documents([(i, "word " * (i % 7), "en", "abc"[i % 3]) for i in range(300)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    written, write = [], mixing.write_mix
    monkeypatch.setattr(mixing, "write_mix", lambda *args: written.append(write(*args)) or written[0])
    taken = {r["doc_id"]: r["taken"] for r in jobs.source_mix(spark, str(tmp_path)).collect()}
    mix = Counter()
    for r in written[0].select("document.*").collect():
        mix[r["doc_id"]] += len(r["text"].split())
    assert len(taken) == 300 and 0 in taken.values() and all(taken[i] == mix[i] for i in taken)


def test_shards_are_exact_and_uniform(spark, odd_documents, tmp_path):
    spark.range(10_007).withColumnRenamed("id", "doc_id").repartitionByRange(14, "doc_id").write.parquet(f"{tmp_path}/rows")
    docs = spark.read.parquet(f"{tmp_path}/rows")
    got = sharding.write_shards(docs, f"{tmp_path}/shards").collect()
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert sorted(map(len, slots.values())) == [625] * 9 + [626] * 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(r["doc_id"] for r in got) == list(range(10_007))
    near = Counter((r["doc_id"] // 1000, r["shard"]) for r in got if r["doc_id"] < 10_000)
    assert sum((n - 62.5) ** 2 / 62.5 for n in near.values()) < 220  # chi-square, 159 cells of freedom
    halves = Counter((r["doc_id"] < 5000, r["slot"] < 312) for r in got)
    assert all(2300 < n < 2700 for n in halves.values())
    sizes = Counter(r["shard"] for r in sharding.write_shards(odd_documents, f"{tmp_path}/odd", 4).collect())
    assert sorted(sizes.values()) == [2, 2, 2, 3]
    assert sharding.write_shards(odd_documents.limit(0), f"{tmp_path}/none", 4).count() == 0
    clashing = odd_documents.withColumnsRenamed({"size": "Shard", "score": "slot"})
    assert sharding.write_shards(clashing, f"{tmp_path}/clash", 4).columns == ["doc_id", "text", "lang", "source", "shard", "slot"]


def test_partitions_stay_the_same_with_fewer_cores(spark, tmp_path):
    spark.range(50_000).withColumnRenamed("id", "doc_id").repartition(3).write.parquet(f"{tmp_path}/rows")
    docs = spark.read.parquet(f"{tmp_path}/rows")
    parallelism = "spark.sql.leafNodeDefaultParallelism"

    def blocks():
        return sorted((r[0], r[1]) for r in docs.groupBy(F.spark_partition_id()).count().collect())

    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    free = blocks()
    with sharding.same_partitions(spark):
        assert spark.conf.get(parallelism) == str(spark.sparkContext.defaultParallelism) and blocks() == free
    spark.conf.set(parallelism, "31")
    other = blocks()
    with sharding.same_partitions(spark):
        assert spark.conf.get(parallelism) == "31" and blocks() == other != free
    spark.conf.unset(parallelism)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_moved_rows_raise_an_error(documents, tmp_path, monkeypatch):
    counts = sharding.communication_matrix
    monkeypatch.setattr(sharding, "communication_matrix", lambda sizes, *rest: counts([n + 1 for n in sizes], *rest))
    with pytest.raises(RuntimeError):
        sharding.write_shards(documents(["a", "b", "c"]), f"{tmp_path}/shards", 2)


def test_shards_hold_whole_documents(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.document_shards(spark, str(tmp_path))
    folder = got.inputFiles()[0].rsplit("/shard=", 1)[0]
    written = spark.read.parquet(folder)
    assert sorted(map(str, written.select(odd_documents.columns).collect())) == sorted(map(str, odd_documents.collect()))
    assert sorted(r["size"] for r in got.collect()) == sorted(len((r["text"] or "").encode()) + 1 for r in odd_documents.collect())


def test_drawn_counts_follow_the_hypergeometric_law():
    from math import comb
    rng = random.Random(3)
    seen = Counter(sharding.hypergeometric(7, 13, 8, rng) for _ in range(40_000))
    for k in range(8):
        assert seen[k] / 40_000 == pytest.approx(comb(7, k) * comb(13, 8 - k) / comb(20, 8), abs=0.01)
    matrix = sharding.communication_matrix([5, 0, 11, 7], 3, rng)
    assert [sum(r) for r in matrix] == [5, 0, 11, 7] and sorted(map(sum, zip(*matrix))) == [7, 8, 8]


def grams(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_duplicate_classes_equal_brute_force(documents, odd_documents):
    rng, texts = random.Random(4), []
    for _ in range(25):
        words = [f"w{rng.randrange(5000)}" for _ in range(120)]
        for _ in range(rng.randint(1, 6)):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"v{rng.randrange(5000)}"
            texts.append(" ".join(copy))
    texts += texts[:5] + ["three words only", "three words only", "", None, "  "]
    sets = [grams(t or "") for t in texts]
    links, parent = [set() for _ in texts], list(range(len(texts)))

    def find(i):
        return i if parent[i] == i else find(parent[i])
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                parent[max(find(i), find(j))] = min(find(i), find(j))
                if texts[i] != texts[j]:
                    links[i].add(texts[j])
                    links[j].add(texts[i])
    docs = documents(texts)
    for settings in (near_duplicates.JoinSettings(), near_duplicates.JoinSettings(block_texts=2, block_shingles=300)):
        got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates.near_duplicates(docs, settings).collect()}
        assert got == {i: (find(i), len(links[i])) for i in range(len(texts))}
    kept = near_duplicates.one_per_class(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {find(i) for i in range(len(texts))}
    assert near_duplicates.near_duplicates(odd_documents).count() == 9
    assert near_duplicates.near_duplicates(odd_documents.limit(0)).count() == 0


def test_one_per_class_keeps_texts_without_own_id(documents):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (2, texts[0]), (None, texts[1])]
    kept = near_duplicates.one_per_class(documents([(i, t, "en", "s") for i, t in rows])).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, texts[1]), (1, texts[2]), (1, texts[3]), (2, texts[0])]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(1000, i) for i in range(1001, 1060)] + [(7, 7), (None, 3), (2, 1)]
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 1000 for i in range(1000, 1060)}


def test_nearest_vectors_reach_brute_force(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    points[100:400] = points[100]  # one vector many times
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] + [1.0] * 15), (5003, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>")
    got = defaultdict(list)
    for r in vector_search.search(table, table.where("vec_id % 20 = 0"), "vec_id", "v", 20).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["id"], r["score"]))
    found = 0
    assert set(got) == set(range(0, 3000, 20))
    for q, hits in got.items():
        score = points @ points[q]
        order = [i for i in np.lexsort((np.arange(3000), -np.round(score, 9))) if i != q][:20]
        assert len({i for i, _ in hits}) == 20 and q not in {i for i, _ in hits}
        assert [s for _, s in hits] == pytest.approx([score[i] for i, _ in hits])
        found += len({i for i, _ in hits} & set(order))
    assert found / 20 / len(got) >= 0.9
    few = table.where("vec_id < 5 or vec_id >= 5000")
    assert vector_search.search(few, few, "vec_id", "v", 20).count() == 5 * 4
    assert vector_search.search(table.limit(0), table.limit(0), "vec_id", "v", 20).count() == 0


def test_centroid_graph_finds_the_nearest():
    rng = np.random.default_rng(7)
    centroids, points = rng.normal(size=(1500, 24)), rng.normal(size=(300, 24))
    ids, away = vector_search.CentroidGraph(centroids).nearest(points, 10)
    exact = ((points[:, None] - centroids) ** 2).sum(axis=2)
    true = np.argsort(exact, axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(ids.tolist(), true.tolist())]) > 0.95
    assert np.allclose(away, np.take_along_axis(exact, ids, 1)) and (np.diff(away, axis=1) >= 0).all()
    ids, away = vector_search.CentroidGraph(np.array([[1.0, 0.0], [1.0, 0.0], [0.0, 2.0]])).nearest(np.zeros((2, 2)), 5)
    assert ids.tolist()[0][:3] == [0, 1, 2] and set(ids[0][3:]) <= {-1}
    assert vector_search.balanced_centroids(np.ones((3, 2)), 9).shape == (3, 2)


def test_nearest_vectors_are_found_among_hundreds_of_lists(spark):
    points = np.random.default_rng(6).normal(size=(12_000, 32))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, v array<double>")
    settings = vector_search.SearchSettings(list_size=20)
    found = 0
    for r in vector_search.search(table, table.where("vec_id % 60 = 0"), "vec_id", "v", 20, settings).groupBy("query_id").agg(
            F.collect_set("id").alias("ids")).collect():
        score = points @ points[r["query_id"]]
        score[r["query_id"]] = -np.inf
        found += len(set(r["ids"]) & set(np.argsort(-score)[:20].tolist()))
    assert found / 20 / 200 >= 0.9
