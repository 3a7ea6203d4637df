"""Importance resampling against plain Python, on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import xxhash

from effortlens.llm import importance


def features(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_draw(docs, target, buckets, percent, least):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets
    s = Counter(bucket(f) for _, text in docs for f in features(text)[1])
    t = Counter(bucket(f) for text in target for f in features(text)[1])
    total_s, total_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    rows = []
    for doc_id, text in docs:
        words, found = features(text)
        gains = [math.floor(1000 * math.log((t[bucket(f)] + 1) * total_s / ((s[bucket(f)] + 1) * total_t))) for f in found]
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        rows.append((doc_id, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2 ** 32)))))
    order = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(order[:len(order) * percent // 100])}
    return [(*r, rank.get(r[0])) for r in rows]


def some_texts(seed, n):
    rng = random.Random(seed)
    words = ["The", "cat", "SAT", "été", "漢字", "x1", "3", "a", "b", "c" * 70, "c" * 70 + "d", "longerword-split"]
    return [rng.choice(["", " "]) + "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "\x00"]) for _ in range(rng.randrange(60)))
            for _ in range(n)]


def test_draw_equals_plain_python(documents):
    texts, target = [None, "", "?!", "É", "x" * 5000, *some_texts(1, 150)], [None, *some_texts(2, 9)[:8], "cat sat cat"]
    docs = documents(texts)
    gains = importance.fit_gains(docs, documents(target), buckets=97)
    weighed = importance.weigh_documents(docs, gains, keep=["doc_id"])
    got = importance.draw(weighed, percent=30, least_words=12).orderBy("doc_id").collect()
    want = plain_draw(list(enumerate(texts)), target, 97, 30, 12)
    assert [tuple(r[c] for c in ("doc_id", "n_words", "n_features", "weight", "score", "rank")) for r in got] == want


def test_ngrams_with_equal_hashes_keep_their_own_slots(monkeypatch):
    monkeypatch.setattr(importance.xxhash, "xxh64_intdigest", lambda word: len(word) % 3)
    monkeypatch.setattr(importance, "hash_words", lambda eights, starts, lengths: lengths % 3)
    words = [b"ab", b"ba", b"ab", b"abcdefgh1", b"abcdefgh2", b"abcdefgh1", b"z" * 80, b"z" * 79 + b"y", b"z" * 80]
    ends = np.cumsum([len(w) for w in words])
    starts = np.append(0, ends[:-1])
    table = importance.NgramTable(np.frombuffer(b"".join(words), np.uint8), starts, ends, 1000)
    kinds = {w: table.slots[i] for i, w in enumerate(words)}
    assert [kinds[w] for w in words] == list(table.slots) and len(set(kinds.values())) == 6
    assert [table.count[s] for s in table.slots] == [words.count(w) for w in words]
    assert [table.bucket[s] for s in table.slots] == [zlib.crc32(w) % 1000 for w in words]


def test_hashes_equal_the_library():
    data = np.random.default_rng(1).integers(0, 256, 400, np.uint8)
    starts, lengths = np.arange(300) % 97, np.arange(300) % 32
    eights = np.ndarray(len(data) - 7, "<u8", data.tobytes(), strides=(1,))
    want = [data[a:a + n].tobytes() for a, n in zip(starts, lengths)]
    assert importance.hash_words(eights, starts, lengths).tolist() == [xxhash.xxh64_intdigest(w) for w in want]
    assert importance.checksums(data, starts, lengths).tolist() == [zlib.crc32(w) for w in want]


def test_target_like_documents_are_drawn_whole(documents):
    rng = random.Random(4)
    def text(words):
        return " ".join(rng.choice(words) for _ in range(60))
    alike, others = "red green blue pink".split(), "one two three four".split()
    docs = documents([text(alike if i % 4 == 0 else others) for i in range(200)])
    drawn = importance.sampled_documents(docs, documents([text(alike) for _ in range(20)]))
    rows = drawn.collect()
    assert drawn.columns == docs.columns and len(rows) == 50
    assert sum(r["doc_id"] % 4 == 0 for r in rows) >= 40 and all(len(r["text"]) > 60 for r in rows)


def test_odd_rows_and_empty_tables(odd_documents, documents):
    gains = importance.fit_gains(odd_documents, documents([]))
    drawn = importance.draw(importance.weigh_documents(odd_documents, gains), 100, 1)
    rows = drawn.collect()
    assert len(rows) == 9 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4, 5, 6]
    assert {r["doc_id"] for r in rows if r["rank"] is None} == {1, 2, 3} and set(drawn.columns) > set(odd_documents.columns)
    assert importance.draw(importance.weigh_documents(odd_documents.limit(0), gains)).count() == 0
