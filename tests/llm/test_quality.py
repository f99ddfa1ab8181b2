import numpy as np
import pytest

from corpus_pipeline import keep_good_quality
from tests.conftest import data_dir
from tests.llm.odd_rows import ODD_TEXTS, no_docs, odd_docs
from vidlake.llm.boosting import fit_boosted_trees
from vidlake.llm.quality_classifier import fit_quality_classifier, score_documents
from vidlake.llm.quality_rules import apply_quality_rules, document_statistics, fit_quality_rules, words_in_repeated_windows
from vidlake.llm.samples import is_held_out
from vidlake.llm.word_hashes import hash_words


def test_trees_learn_an_interaction_and_respect_monotonic_features():
    draw = np.random.default_rng(0)
    x = draw.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    assert ((fit_boosted_trees(x, y).probability(x) > 0.5) == y).mean() > 0.97
    noisy = (x[:, 2] + draw.normal(0, 0.5, 4000) > 0.5).astype(float)
    model = fit_boosted_trees(x, noisy, monotonic=[0, 0, 1])
    grid = np.column_stack([np.full(200, 0.3), np.full(200, 0.7), np.linspace(0, 1, 200)])
    assert (np.diff(model.probability(grid)) >= -1e-12).all()


@pytest.mark.parametrize("seed", range(20))
def test_repeated_windows_equal_a_direct_count(seed):
    codes = np.random.default_rng(seed).integers(0, 4, 25)
    windows = [tuple(codes[i:i + 3]) for i in range(23)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    assert words_in_repeated_windows(codes) == len(covered)


def test_statistics_of_a_small_text():
    # Seven words of ten characters, four of them symbols; one line recurs exactly, and every word but "#" is in a recurring window.
    assert document_statistics("a é|\n\n a é|\na é|\n#\n")[0] == [7, 10, 4, 1, 6]
    assert document_statistics(None)[0] == document_statistics("")[0] == [0] * 5


def test_word_hashes_depend_on_the_word_only():
    texts = [b"ab cd  ab\n", b"", b"cd ab\tabc", b" "]
    found = hash_words(texts)
    words = [w for t in texts for w in t.split()]
    assert found.offsets.tolist() == [0, 3, 3, 6, 6]
    assert len(set(zip(words, found.hashes.tolist()))) == len(set(words)) == len(set(found.hashes.tolist()))


@pytest.fixture(scope="module")
def tables(spark):
    folder = f"{data_dir()}/sf0.01"
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def _held_out_accuracy(judged, labels, verdict):
    rows = judged.join(labels, "doc_id").where(is_held_out(judged["doc_id"])).selectExpr(f"{verdict} v", "quality").toPandas()
    assert len(rows) > 50
    return (rows["v"] == (rows["quality"] == 1)).mean()


def test_rules_separate_held_out_documents(spark, tables):
    docs, labels = tables
    model = fit_quality_rules(docs, labels)
    assert _held_out_accuracy(apply_quality_rules(docs, model), labels, "probability >= 0.5") > 0.95
    odd = apply_quality_rules(odd_docs(spark), model)
    assert odd.count() == len(ODD_TEXTS) and odd.where("doc_id < 4 and (kept or not base_failed)").count() == 0
    assert apply_quality_rules(no_docs(spark), model).count() == 0


def test_classifier_separates_held_out_documents(spark, tables):
    docs, labels = tables
    model = fit_quality_classifier(docs, labels)
    assert _held_out_accuracy(score_documents(docs, model), labels, "predicted = 1") > 0.95
    odd = score_documents(odd_docs(spark), model)
    assert odd.count() == odd.where("score between 0 and 1").count() == len(ODD_TEXTS)
    assert score_documents(no_docs(spark), model).count() == 0


def test_models_without_labels_are_constant(spark, tables):
    docs, labels = tables
    none = labels.limit(0)
    assert score_documents(docs, fit_quality_classifier(docs, none)).where("score <> 0.5").count() == 0
    assert apply_quality_rules(docs, fit_quality_rules(docs, none)).select("probability").distinct().count() == 1


def test_all_documents_stay_without_labels(spark, tmp_out):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_out}/labels.parquet")
    assert keep_good_quality(spark, odd_docs(spark), tmp_out).count() == len(ODD_TEXTS)
