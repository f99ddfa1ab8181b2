from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.odd_rows import ODD_TEXTS, no_docs, odd_docs, prose
from vidlake.llm.components import connected_components
from vidlake.llm.exact_dedup import ENTRY_SIZE, TextTable, mark_copies
from vidlake.llm.hot_keys import ties_within, with_totals
from vidlake.llm.line_templates import drop_recurring_lines
from vidlake.llm.ngram_join import choose_bands, keep_one_of_each_class, similar_documents


def test_table_compares_whole_texts():
    table = TextTable()
    for i in range(3000):
        assert table.add(i.to_bytes(8, "little"), str(i % 1500) + "x" * (i // 1500), 1, i)
    assert len(table.texts) == 3000 and table.size > 3000 * ENTRY_SIZE  # short texts take memory too
    with pytest.raises(ValueError, match="same digest|have the digest"):
        table.add((5).to_bytes(8, "little"), "another text", 1, 0)


@pytest.mark.parametrize("table_chars", [1 << 27, 5 * (ENTRY_SIZE + 40)])
def test_exact_copies_also_when_tables_overflow(spark, table_chars):
    rows = [(i, f"text {i % 40} " * 5) for i in range(200)] + [(None, "text 0 " * 5), (900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    size = Counter(t or "" for _, t in rows)
    keep = {t or "": max(i for i, u in rows if (u or "") == (t or "") and i is not None) for _, t in rows}
    text_of = dict(rows)
    found = mark_copies(docs, table_chars=table_chars).collect()
    assert len(found) == len(rows)
    for row in found:
        text = text_of[row.doc_id] or ""
        assert (row.keep_id, row.group_size, row.kept) == (keep[text], size[text], row.doc_id == keep[text])
    assert mark_copies(no_docs(spark)).count() == 0
    assert mark_copies(odd_docs(spark)).count() == len(ODD_TEXTS)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + k) for k in range(1, 30)] + [(200, 201), (201, 200), (300, 300)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{100 + k: 100 for k in range(30)}, 200: 200, 201: 200}


def test_totals_and_ties_of_hot_keys(spark):
    rows = [(1, v) for v in range(3000)] + [(2, 5), (2, 5), (3, 7), (None, 8)]
    df = spark.createDataFrame(rows, "k long, v long")
    totals = {1: (3000, 0), 2: (2, 5), 3: (1, 7)}
    found = with_totals(df, "k", "v", n=F.count("*"), least=F.min("v"))
    assert sorted(map(tuple, found.collect())) == sorted((k, v, *totals[k]) for k, v in rows if k)
    ties = ties_within(df.where("k is not null"), "k", "v")
    assert ties.count() < 3000 and ties.groupBy("b").count().agg(F.max("count")).first()[0] < 200
    assert dict(connected_components(ties).collect()) == {v: 0 for v in range(3000)}


def test_bands_reach_the_asked_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 320


def _direct_classes(rows):
    def grams(text):
        words = (text or "").encode().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [grams(t) for _, t in rows]
    label, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and b and 10 * len(a & b) >= 8 * len(a | b):
                links[i] += 1
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    least = {c: min(rows[i][0] for i in range(len(rows)) if label[i] == c) for c in label}
    return {rows[i][0]: (least[label[i]], links[i]) for i in range(len(rows))}


def test_near_copies_equal_a_direct_comparison(spark, monkeypatch):
    rows = []
    for group in range(12):
        words = prose(group, 120).split()
        for copy in range(6):
            changed = list(words)
            for k in range(copy):
                changed[(17 * k + 5) % 120] = f"new{k}{copy // 2}"
            rows.append((len(rows), " ".join(changed)))
    rows += [(900, ""), (901, None), (902, "a b"), (903, " a  b "), (904, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = _direct_classes(rows)
    found = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(docs).collect()}
    assert found == want
    monkeypatch.setattr("vidlake.llm.ngram_join._BLOCK_DOCS", 2)  # groups are compared block by block
    assert {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(docs).collect()} == want
    kept = keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for c, _ in want.values()})


def test_near_copies_with_odd_rows(spark):
    docs = odd_docs(spark)
    assert similar_documents(docs).count() == len(ODD_TEXTS)
    kept = keep_one_of_each_class(docs)
    assert kept.columns == docs.columns and kept.count() == len(ODD_TEXTS) - 1
    assert similar_documents(no_docs(spark)).count() == 0


def test_recurring_lines_go_and_copies_stay_whole(spark):
    rows = [(i, f"{prose(i, 9)}\nPage {i} of {i + 9}\n{prose(i + 500, 9)}\n{prose(i + 700, 9)}") for i in range(8)]
    rows += [(100 + i, "\n".join(prose(k, 6) for k in range(900, 906))) for i in range(7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in drop_recurring_lines(docs).collect()}
    for doc_id, text in rows:
        lines = text.split("\n")
        expected = [lines[0], *lines[2:]] if 0 < doc_id < 100 else lines
        assert found[doc_id].text == "\n".join(expected)
        assert (found[doc_id].n_lines, found[doc_id].n_dropped) == (len(lines), len(lines) - len(expected))


def _lines_left(spark, rows):
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in rows], "doc_id long, text string")
    return {r.doc_id: r.text.split("\n") for r in drop_recurring_lines(docs).collect()}


def test_short_documents_lose_common_lines_that_are_most_of_their_text(spark):
    common = [prose(k, 8) for k in range(3)]
    rows = [(i, [*common, prose(50 + i, 12)]) for i in range(8)]
    assert _lines_left(spark, rows) == {i: lines if i == 0 else lines[3:] for i, lines in rows}


def test_lines_that_differ_in_words_share_a_template(spark):
    start = prose(1, 3)
    rows = [(i, [f"{start} shared by {prose(60 + i, 1)}x on the same page", prose(80 + i, 30)]) for i in range(6)]
    other = [(10 + i, [f"{start} {prose(200 + i, 7)}", prose(90 + i, 30)]) for i in range(6)]
    assert _lines_left(spark, rows + other) == {i: lines[1:] if 0 < i < 10 else lines for i, lines in rows + other}


def test_long_passages_go_from_the_second_document_on(spark):
    passage, short = prose(1, 51), prose(2, 50)
    rows = [(i, [prose(10 + i, 90), passage, short]) for i in range(2)]
    assert _lines_left(spark, rows) == {0: rows[0][1], 1: [rows[1][1][0], short]}


def test_documents_of_many_lines(spark):
    """Quadratic work on the lines of a document would take hours here."""
    common = [f"the line {prose(k, 3)} recurs" for k in range(30_000)]
    rows = [(i, [*common, *(f"the line {prose(10**6 * i + k, 4)}" for k in range(10_000))]) for i in range(1, 7)]
    left = _lines_left(spark, rows)
    assert left[1] == rows[0][1] and all(not set(common) & set(left[i]) and len(left[i]) > 9_900 for i in range(2, 7))


def test_lines_in_scripts_without_spaces(spark):
    """Digits in a line do not make it equal to every other line with digits."""
    own = [chr(0x4E00 + i) * 60 + f"{2000 + i}" + chr(0x5E00 + i) * 9 for i in range(12)]
    shared = "".join(chr(0x6E00 + k) for k in range(60))
    rows = [(i, [own[i], shared, own[i + 6]]) for i in range(6)]
    assert _lines_left(spark, rows) == {i: lines if i == 0 else [lines[0], lines[2]] for i, lines in rows}


def test_lines_of_odd_rows(spark):
    docs = odd_docs(spark)
    found = drop_recurring_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert sorted(map(str, (tuple(r)[:5] for r in found.collect()))) == sorted(map(str, map(tuple, docs.collect())))
    assert drop_recurring_lines(no_docs(spark)).count() == 0
