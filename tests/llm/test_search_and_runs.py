import math
import random
import re
from collections import Counter

import pytest

from tests.llm.odd_rows import ODD_TEXTS, no_docs, odd_docs, prose
from vidlake.llm.periodic_runs import collapse_periodic_runs, find_runs
from vidlake.llm.queries import periodic_run_digests
from vidlake.llm.ranked_search import rank_documents


def direct_runs(words):
    """Every run by comparing all words one period apart."""
    runs = set()
    for period in range(1, len(words) // 4 + 1):
        equal = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for end, same in enumerate(equal):
            if not same:
                length = end - start + period
                part = words[start:start + length]
                if length >= max(6, 4 * period) and not any(part[q:] == part[:-q] for q in range(1, period)):
                    runs.add((start, length, period))
                start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repetitive_words(draw):
    words = [draw.randint(1, draw.choice([1, 2, 3, 8])) for _ in range(draw.randint(0, 40))]
    for _ in range(draw.randint(0, 2)):
        part = [draw.randint(1, 4) for _ in range(draw.randint(1, 5))]
        words += (part * draw.randint(2, 8))[:-draw.randint(1, 3)]
    return words


@pytest.mark.parametrize("seed", range(10))
def test_runs_equal_a_direct_search(seed):
    draw = random.Random(seed)
    for _ in range(200):
        words = repetitive_words(draw)
        assert [tuple(r) for r in find_runs(words).tolist()] == direct_runs(words)


def test_runs_of_documents_equal_a_direct_search(spark):
    draw = random.Random(5)
    texts = ["  ".join(map(str, repetitive_words(draw))) + "\n" for _ in range(300)]
    texts += [prose(1, 3000) + " a b c" * 900 + " " + prose(2, 3000), "x " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in collapse_periodic_runs(docs).collect():
        words = texts[row.doc_id].split()
        runs = direct_runs(words) if row.doc_id < 300 else [(3000, 2700, 3)] if row.doc_id == 300 else [(0, 30_000, 1)]
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_of_odd_rows(spark):
    assert collapse_periodic_runs(odd_docs(spark)).where("size(runs) = 0").count() == len(ODD_TEXTS)
    digests = periodic_run_digests(odd_docs(spark)).collect()
    assert len(digests) == len(ODD_TEXTS) and all(r.runs_sha256 and r.collapsed_sha256 and r.start is None for r in digests)
    assert periodic_run_digests(no_docs(spark)).count() == 0


def test_the_run_with_most_repetitions_is_reported(spark):
    text = "a b " * 5 + "x " + "c " * 6 + "y " + "d " * 6
    row = periodic_run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 11, 6, 1, 6000)


def _terms(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def direct_ranking(docs, items, k):
    """Every document scored for every item."""
    docs = [(i, Counter(_terms(t))) for i, t in docs if _terms(t)]
    n_docs, total = len(docs), sum(sum(c.values()) for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    rows = []
    for item, text in items:
        scored = []
        for doc, counts in docs:
            norm = 25 + 75 * sum(counts.values()) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * norm))
                for t in _terms(text) if t in counts)
            scored.append((-score, doc is None, doc or 0, doc))
        rows += [(item, r + 1, s[3], -s[0]) for r, s in enumerate(sorted(scored)[:k]) if s[0] < 0]
    return sorted(rows, key=str)


@pytest.mark.parametrize("options", [{}, {"shard_postings": 40}, {"block_terms": 20, "k": 3}])
def test_ranking_equals_scoring_all_documents(spark, options):
    draw = random.Random(3)
    vocabulary = [f"{c}{d}" for c in "aBcédE漢" for d in range(12)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, " ".join(draw.choices(vocabulary, weights, k=draw.randint(0, 60)))) for i in range(400)]
    docs += [(1000 + i, docs[i][1]) for i in range(100)] + [(None, "a1 a2"), (2000, None), (2001, "- . -")]
    items = [(i, "-".join(draw.choices(vocabulary, k=draw.randint(0, 12)))) for i in range(40)] + [(50, None), (51, docs[7][1])]
    found = rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items + items[:5], "item_id long, text string"), **options)
    assert sorted(map(tuple, found.collect()), key=str) == direct_ranking(docs, items, options.get("k", 10))


def test_ranking_of_odd_rows(spark):
    items = odd_docs(spark).withColumnRenamed("doc_id", "item_id")
    found = rank_documents(odd_docs(spark), items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert found.where("item_id = 6 and rank = 1 and doc_id = 6").count() == 1
    assert found.where("item_id < 4").count() == 0
    assert rank_documents(no_docs(spark), items).count() == rank_documents(odd_docs(spark), items.limit(0)).count() == 0
