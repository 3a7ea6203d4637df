"""Edit fingerprints against a plain walk, and near copies among made-up texts."""

import random

import pyarrow as pa
import pytest

from effortlens.llm import edit_fingerprints as prints


def plain_walk(text):
    """Step by step through one text."""
    one, _ = prints.stays()
    noted, notes, step = set(prints.noted_steps()[:900].tolist()), [], 0
    for c in text or "":
        found = int(prints.characters()[ord(c)])
        for _ in range(int(one[found & 3, step % prints.PERIOD])):
            if step in noted:
                notes.append("0123456789abcdef"[found >> 2])
            step += 1
    return "".join(notes)


def some_text(rng, size):
    return "".join(rng.choice("abcdefghij klmnopé漢😀") for _ in range(size))


@pytest.mark.parametrize("one_by_one", [0, 3, 100])
def test_fingerprints_equal_a_plain_walk(one_by_one, monkeypatch):
    monkeypatch.setattr(prints, "ONE_BY_ONE", one_by_one)
    rng = random.Random(one_by_one)
    texts = [None, "", "a", "ab", "x" * 3000, *[some_text(rng, rng.choice([3, 4, 5, 50, 700])) for _ in range(20)], None]
    got = prints.fingerprint_batch(pa.array(texts, pa.string()), 900).to_pylist()
    assert got == [plain_walk(t) for t in texts]
    assert prints.fingerprint_batch(pa.array([], pa.string())).to_pylist() == []


def test_likeness_falls_with_edits():
    rng = random.Random(1)
    text, other = some_text(rng, 2000), some_text(rng, 2000)
    edited = text[:700] + "!" + text[701:1200] + text[1203:]
    a, b, half, c, empty = prints.fingerprint_batch(pa.array([text, edited, text[:1000] + other[:1000], other, ""])).to_pylist()
    assert prints.likeness(a, a) == 1 and prints.likeness(empty, empty) == 1 and prints.likeness(a, empty) == 0
    assert prints.likeness(a, b) > 0.85 and 0.4 < prints.likeness(a, half) < 0.7 and prints.likeness(a, c) < 0.25


def test_near_copies_share_a_class(documents, odd_documents):
    rng = random.Random(2)
    originals = [some_text(rng, rng.randrange(300, 3000)) for _ in range(12)]
    def copy(text, n):
        place = len(text) - 1 - n % 20
        return text[:place] + "#" + text[place + 1:]
    texts = [copy(t, n) if n else t for t in originals for n in range(5)] + [some_text(rng, 500) for _ in range(20)]
    got = {r["doc_id"]: r["class_id"] for r in prints.similar_documents(documents(texts)).collect()}
    assert got == {i: i // 5 * 5 if i < 60 else i for i in range(80)}
    odd = prints.similar_documents(odd_documents).collect()
    assert len(odd) == 9 and {r["class_id"] for r in odd if r["doc_id"] in (1, 2)} == {1}
    assert prints.similar_documents(odd_documents.limit(0)).count() == 0
    marked = prints.fingerprint_documents(odd_documents.withColumnRenamed("score", "Fingerprint"))
    assert marked.columns == ["doc_id", "text", "lang", "source", "size", "fingerprint"] and marked.count() == 9
