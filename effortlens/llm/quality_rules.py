"""Quality rules as weak supervision.

Each rule looks at a few counts of a text and votes "good" (1), "bad" (-1) or
abstains (0).  No rule decides alone: expectation-maximisation estimates from
the votes of all documents how often each rule is right, and a document is
kept if its posterior probability of being good is high enough.

All work on texts is built-in Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from effortlens.llm.frames import stored, without

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MARKS = SYMBOLS + "!?"
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks"]
RULES = ["length", "word_length", "symbols", "marks", "lines", "repeats"]


def repeated_words(hashes: Column, count: Column, width: int) -> Column:
    """Words that lie in a window found twice or more in the text, from the hashes of all windows.

    Each window becomes one long: its hash with the low part replaced by its
    position.  After sorting, equal windows are neighbours.
    """
    def group(key: Column) -> Column:
        return key - F.pmod(key, count)

    keys = F.sort_array(F.transform(hashes, lambda h, i: group(h) + i))
    # One-element arrays bind the sorted keys and their groups, so that each is computed once.
    places = F.flatten(F.flatten(F.transform(F.array(keys), lambda k: F.transform(
        F.array(F.transform(k, group)), lambda g: F.filter(
            F.transform(k, lambda key, i: F.when(
                (F.get(g, i) == F.get(g, i - 1)) | (F.get(g, i) == F.get(g, i + 1)), F.pmod(key, count))),
            lambda place: place.isNotNull())))))
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-width).cast("long").alias("last"))
    covered = F.aggregate(F.sort_array(places), start, lambda acc, place: F.struct(
        (acc["words"] + F.least(F.lit(width), place - acc["last"])).alias("words"), place.alias("last")),
        lambda acc: acc["words"])
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(0).cast("long")


def measure(docs: DataFrame, text: str = "text", width: int = 5) -> DataFrame:
    """Add a struct ``stats`` of counts over each whole text; a null text counts as empty.

    Words, lines and window hashes are columns of their own on the way: each
    is used more than once, and Spark then computes it once per text.
    """
    own = [F.col(f"`{c}`") for c in docs.columns]
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(whole, F.lit(SPACE))
    cut = docs.select(
        *own, F.translate(whole, SPACE, "").alias("stats_dense"),
        F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "").alias("stats_lines"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
            F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("stats_words"))
    words, lines, dense = F.col("stats_words"), F.col("stats_lines"), F.col("stats_dense")
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - width), lambda i: F.shiftright(
        F.xxhash64(*[F.get(words, i + k) for k in range(width)]), 1))
    hashed = cut.withColumn("stats_windows", F.when(F.size(words) >= width, windows).otherwise(
        F.array().cast("array<long>")))

    def occurrences(characters: str) -> Column:
        rest = dense
        for character in characters:
            rest = F.replace(rest, F.lit(character), F.lit(""))
        return (F.length(dense) - F.length(rest)).cast("long")

    return hashed.select(*own, F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(dense).cast("long").alias("word_chars"),
        occurrences(SYMBOLS).alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("stats_windows"), F.size(words), width).alias("n_repeat_words"),
        occurrences(MARKS).alias("n_marks")).alias("stats"))


def votes(stats: str = "stats") -> list[Column]:
    """One vote per rule of ``RULES``.

    Most rules only spot one fault and otherwise abstain.  The rule on marks
    also votes "good", for prose, and overlaps with the others: agreement on
    some documents is what accuracies are learned from.
    """
    s = {name: F.col(f"{stats}.{name}") for name in STATS}
    per_word = {name: s[name] / F.greatest(s["n_words"], F.lit(1)) for name in STATS}

    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    return [
        vote(s["n_words"] < 10, F.lit(False)),
        vote((per_word["word_chars"] < 2.5) | (per_word["word_chars"] > 15), F.lit(False)),
        vote(per_word["n_symbols"] > 0.2, F.lit(False)),
        vote(per_word["n_marks"] > 0.2, per_word["n_marks"] < 0.02),
        vote(s["n_dup_lines"] * 10 > s["n_words"], F.lit(False)),
        vote(per_word["n_repeat_words"] > 0.2, F.lit(False)),
    ]


def fit_accuracies(patterns: list[tuple[list[int], int]], start: float = 0.8, prior_weight: float = 0.1,
                   rounds: int = 100) -> tuple[float, list[float]]:
    """Share of good documents and each rule's accuracy, by expectation-maximisation.

    ``patterns`` are distinct vote lists with their document counts: at most
    three to the power of the number of rules, whatever the corpus.  Accuracies
    start at ``start`` and are drawn towards it by ``prior_weight`` of all documents.
    """
    total = sum(n for _, n in patterns)
    rules = len(RULES)
    good, accuracy = start, [start] * rules
    if not total:
        return good, accuracy
    pull = prior_weight * total
    for _ in range(rounds):
        right, cast, weight = [start * pull] * rules, [pull] * rules, start * pull
        for pattern, n in patterns:
            p = posterior_of(pattern, good, accuracy)
            weight += n * p
            for j, vote in enumerate(pattern):
                if vote:
                    cast[j] += n
                    right[j] += n * (p if vote > 0 else 1 - p)
        before = accuracy
        good, accuracy = weight / (total + pull), [r / c for r, c in zip(right, cast)]
        if max(abs(a - b) for a, b in zip(accuracy, before)) < 1e-9:
            break
    return good, accuracy


def posterior_of(pattern: list[int], good: float, accuracy: list[float]) -> float:
    odds = math.log(good / (1 - good)) + sum(v * math.log(a / (1 - a)) for v, a in zip(pattern, accuracy))
    return 1 / (1 + math.exp(-odds))


def judge(docs: DataFrame, keep_text: bool = True, threshold: float = 0.5) -> DataFrame:
    """Add the counts, ``base_failed``, ``quality`` (posterior) and ``kept`` to every document.

    ``base_failed`` marks texts under ten words and those with over a fifth of
    their words in repeated windows; they are never kept.  Null and empty
    texts have no words and fail.  Repeated rows count as often as they occur.
    Input columns with the names of added ones are replaced; an empty table
    gives no rows.  Texts are read and measured once; ``keep_text=False``
    leaves them out of the result.
    """
    added = [*STATS, "base_failed", "quality", "kept", "stats", "votes"]
    measured = measure(without(docs, *added))
    measured = measured.withColumn("votes", F.array(*votes()))
    measured = stored(measured if keep_text else measured.drop("text"), "quality-votes")
    patterns = [(r["votes"], r["count"]) for r in measured.groupBy("votes").count().collect()]
    good, accuracy = fit_accuracies(sorted(patterns))
    odds = F.lit(math.log(good / (1 - good)))
    for j, a in enumerate(accuracy):
        odds = odds + F.get("votes", F.lit(j)) * math.log(a / (1 - a))
    failed = (F.col("stats.n_words") < 10) | (100 * F.col("stats.n_repeat_words") > 20 * F.col("stats.n_words"))
    return (measured.select("*", "stats.*").withColumn("base_failed", failed)
            .withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)).drop("stats", "votes"))


def accepted_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    names = {c.lower() for c in docs.columns}
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                        (F.col("text") if "text" in names else F.lit(None)).alias("text"))
    return judge(whole, keep_text=False).where("kept").select("document.*")
