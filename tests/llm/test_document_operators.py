"""Language, quality, rules, domain scores and URL verdicts on small made-up rows."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from effortlens.llm import domain_scoring, language, quality_model, quality_rules, url_filter

ENGLISH = "the cat and the dog went with that man to this house for their dinner there".split()
GERMAN = "der hund und die katze gehen nicht auf das haus zu ihrem essen ein schoen".split()


def sentences(words, seed, size=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(size)) + "."


def test_languages_are_told_apart_on_held_out_texts(documents, odd_documents):
    train = documents([(i, sentences(w, i), lang, "s") for i in range(40) for w, lang in [((ENGLISH, GERMAN)[i % 2], ("en", "de")[i % 2])]])
    profiles = language.language_profiles(train)
    fresh = documents([sentences((ENGLISH, GERMAN)[i % 2], 100 + i, 12) for i in range(20)])
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(fresh, profiles).collect()}
    assert got == {i: ("en", "de")[i % 2] for i in range(20)}
    odd = [(r["doc_id"], r["lang_pred"]) for r in language.identify_languages(odd_documents, profiles).collect()]
    assert len(odd) == 9 and {lang for i, lang in odd if i in (1, 2, 3)} == {"und"}
    assert language.identify_languages(odd_documents, {}).where("lang_pred <> 'und' or score <> 0").count() == 0
    assert language.identify_languages(train.limit(0), profiles).count() == 0


def test_ngram_counts_equal_plain_counting():
    import numpy as np
    texts = ["Ab ab, a", "", "été"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *[len(t.encode()) for t in texts]])
    want = {}
    for i, text in enumerate(texts):
        for word in re.findall(r"[^\W\d_]+", text.lower()):
            grams = list(word) + [f" {word} "[k:k + 2] for k in range(len(word) + 1)] + [f" {word} "[k:k + 3] for k in range(len(word))]
            for g in grams:
                want[i, g] = want.get((i, g), 0) + 1
    got = {}
    for i, key, n in zip(*language.text_ngrams(data, offsets)):
        chars = [key >> 21 * k & 0x1FFFFF for k in (2, 1, 0)]
        got[int(i), "".join(chr(c) for c in chars if c)] = int(n)
    assert got == want


def test_classifier_separates_held_out_texts(documents, odd_documents):
    def text(i):
        clean = sentences(ENGLISH, i)
        return clean if i % 2 else clean.replace(" ", "!! ")
    docs, fresh = documents([text(i) for i in range(200)]), documents([text(1000 + i) for i in range(40)])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    weights = quality_model.fit_quality(docs, labels)
    got = {r["doc_id"]: r["score"] > 0.5 for r in quality_model.score_quality(fresh, weights).collect()}
    assert got == {i: bool(i % 2) for i in range(40)}
    assert (quality_model.fit_quality(docs, labels) == weights).all()
    odd = quality_model.score_quality(odd_documents, weights).collect()
    assert len(odd) == 9 and len({r["score"] for r in odd if r["doc_id"] in (1, 2, 3)}) == 1
    assert not quality_model.fit_quality(docs, labels.limit(0)).any()
    kept = quality_model.accepted_documents(odd_documents, weights, 0.0)
    assert kept.columns == odd_documents.columns and kept.count() == 9


def plain_stats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(w.count(c) for w in words for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_text_counts_equal_plain_counting(documents, odd_documents):
    rng = random.Random(5)
    texts = [None, "", "a b c d e a b c d e", "a a a a a a a", " lead\x0b and  trail \r\n", "a\na\n \nb#|\na"]
    texts += [" ".join(rng.choice("ab") + rng.choice(["", "\n", "*"]) for _ in range(n)) for n in range(3, 60, 4)]
    got = quality_rules.judge(documents(texts), keep_text=False).orderBy("doc_id").collect()
    names = quality_rules.STATS[:5]
    assert [tuple(r[n] for n in names) for r in got] == [plain_stats(t) for t in texts]
    assert all(r["base_failed"] == (s[0] < 10 or 100 * s[4] > 20 * s[0]) for r, s in zip(got, map(plain_stats, texts)))
    assert quality_rules.judge(odd_documents).count() == 9
    assert quality_rules.judge(odd_documents.limit(0)).count() == 0


def test_rules_drop_faulty_texts_and_keep_clean_ones(documents):
    words = [f"word{i}" for i in range(500)]
    texts = [sentences(words, i) for i in range(60)]
    texts += [sentences(words, i).replace(" ", "*** ") for i in range(8)]
    docs = documents(texts)
    kept = quality_rules.accepted_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(60))


def test_accuracies_are_recovered_from_planted_votes():
    rng, patterns = random.Random(1), {}
    truth = [0.95, 0.9, 0.8, 0.85, 0.7, 0.9]
    for _ in range(20_000):
        good = rng.random() < 0.7
        votes = tuple((1 if good else -1) * (1 if rng.random() < a else -1) for a in truth)
        patterns[votes] = patterns.get(votes, 0) + 1
    good, accuracy = quality_rules.fit_accuracies([(list(v), n) for v, n in sorted(patterns.items())], prior_weight=0.0)
    assert good == pytest.approx(0.7, abs=0.02) and accuracy == pytest.approx(truth, abs=0.02)


def test_target_like_texts_get_lower_scores(documents, odd_documents):
    docs = documents([sentences((ENGLISH, GERMAN)[i % 2], i) for i in range(60)])
    got = domain_scoring.score_documents(docs, docs.where("doc_id % 2 = 0 and doc_id < 40").select("doc_id")).collect()
    assert len(got) == 60 and all((r["score"] < 0) == (r["doc_id"] % 2 == 0) for r in got if r["doc_id"] >= 40)
    assert all(r["score"] == pytest.approx(r["target_loss"] - r["background_loss"], abs=1e-6) for r in got)


def test_scores_of_odd_rows(odd_documents):
    ids = odd_documents.select("doc_id")
    odd = domain_scoring.score_documents(odd_documents, ids.union(ids)).collect()
    assert len(odd) == 9 and {r["n_tokens"] for r in odd if r["doc_id"] in (1, 2)} == {0}
    assert domain_scoring.score_documents(odd_documents.limit(0), ids).count() == 0
    assert {r["score"] for r in domain_scoring.score_documents(odd_documents, ids.limit(0)).collect()} == {0.0}


def test_losses_equal_plain_counting_whether_pairs_are_sent_or_joined(documents):
    texts = ["a b a b c", "a b d d", "c a b a", None, "a b a b c", "d d d e"]
    target = {0, 2, 4}
    docs = documents(texts)
    words = [["<start>", *(t or "").split()] if t else [] for t in texts]
    seen = Counter(w for i in target for w in words[i] if w != "<start>")
    words = [[w if w == "<start>" or seen[w] > 1 else "<other>" for w in text] for text in words]
    size = len({w for w in seen if seen[w] > 1}) + 2

    def plain_loss(text, among):
        singles = Counter(w for i in among for w in words[i])
        pairs = Counter(p for i in among for p in zip(words[i], words[i][1:]))
        scale = sum(len(words[i]) for i in target) / sum(singles.values())
        total = scale * sum(n for w, n in singles.items() if w != "<start>")
        return sum(-math.log((scale * pairs[v, w] + 50 * (scale * singles[w] + 1) / (total + size)) / (scale * singles[v] + 50))
                   for v, w in zip(text, text[1:])) / max(len(text) - 1, 1)

    for frequent_words, common_words in ((1000, 0), (1000, 2), (1000, 1000), (0, 1000), (2, 3)):
        got = domain_scoring.score_documents(docs, docs.where("doc_id in (0, 2, 4)").select("doc_id"), frequent_words, common_words)
        assert got.count() == len(texts)
        for r in got.collect():
            text = words[r["doc_id"]]
            assert r["target_loss"] == pytest.approx(plain_loss(text, target))
            assert r["background_loss"] == pytest.approx(plain_loss(text, range(len(texts))))


def test_pairs_are_exchanged_in_arrays_and_priced_alike_in_many_buckets(documents, monkeypatch, capsys):
    docs = documents([sentences(ENGLISH + GERMAN, i) for i in range(40)])
    target, losses = docs.where("doc_id < 10").select("doc_id"), []
    for pairs in (1 << 20, 100):
        monkeypatch.setattr(domain_scoring, "PAIRS_PER_BUCKET", pairs, raising=False)
        for frequent_words in (1000, 5):
            got = domain_scoring.score_documents(docs, target, frequent_words, common_words=3)
            losses.append([x for r in got.orderBy("doc_id").collect() for x in (r["n_tokens"], r["target_loss"], r["background_loss"])])
    assert len(losses[0]) == 120 and all(other == pytest.approx(losses[0]) for other in losses[1:])
    got.explain()
    assert "Window" not in capsys.readouterr().out  # no row and no sorting for every single pair


def test_pages_told_apart_by_query_are_no_aliases(spark):
    pages = spark.createDataFrame([
        (1, "https://shop.example/item?id=1", '<link rel="canonical" href="https://bad.example/x">'),
        (2, "https://shop.example/item?id=2", ""), (3, "https://shop.example/item?utm_source=a&id=1#top", ""),
    ], "page_id long, url string, html string")
    got = url_filter.judge_urls(pages, [url_filter.Rule("block", "bad.example/")]).collect()
    assert {r["page_id"]: r["verdict"] for r in got} == {1: "block", 2: "allow", 3: "block"}


def test_every_target_text_counts(spark):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    texts = domain_scoring.marked_texts(docs, docs.select("doc_id"))
    counts, _ = domain_scoring.count_words(texts, frequent_words=10, common_words=10)
    assert counts.total.tolist() == [[180_000], [180_000]]


def test_blocks_reach_aliases_and_allow_goes_first(spark):
    def link(url):
        return f'<head><link rel="canonical" href="{url}"></head>'
    pages = spark.createDataFrame([
        (1, "http://Bad.example/ads/1?x=1", None), (2, "https://mirror.example/a", link("https://bad.example/ads/1")),
        (3, "https://third.example/b/", '<meta http-equiv="refresh" content="0; url=https://mirror.example/a#top">'),
        (4, "https://good.example/ok", link("https://bad.example/ads/2")), (5, "https://bad.example/ads/2", ""),
        (6, "https://also.example/c", link("https://good.example/ok")), (7, None, None), (8, "no scheme", "<p>"),
        (9, "https://notbad.example/ads/1", ""), (9, "https://notbad.example/ads/1", ""),
    ], "page_id long, url string, html string")
    rules = [url_filter.Rule("block", "bad.example/ads/"), url_filter.Rule("allow", "good.example/")]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got[1] == ("bad.example", "/ads/1", "bad.example/ads/", "block")
    assert [got[i][3] for i in range(1, 10)] == ["block", "block", "block", "allow", "block", "allow", "allow", "allow", "allow"]
    assert got[7][:3] == ("", "", None) and url_filter.judge_urls(pages, rules).count() == 10


def test_rules_on_folders_reach_aliases(spark):
    pages = spark.createDataFrame([
        (1, "https://a.example/x", '<link rel="canonical" href="https://shop.com/de/">', "clash"), (2, "https://a.example/y", '<link rel="canonical" href="/x">', "clash"),
        (3, "https://b.example/", '<link rel="canonical" href="https://shop.com/de">', "clash"), (4, "https://c.example/", "", None),
    ], "page_id long, url string, html string, Host string")
    rules = [url_filter.Rule("block", "com/de/")]
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "allow"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
