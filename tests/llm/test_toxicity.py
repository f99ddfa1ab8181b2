import random

from tests.conftest import data_dir
from tests.llm.odd_rows import ODD_TEXTS, no_docs, odd_docs, prose
from vidlake.llm.samples import is_held_out
from vidlake.llm.toxicity import GROUP_TERMS, fit_toxicity_classifier, score_toxicity, swapped


def test_swaps_change_group_names_only():
    others = list(swapped({"the", "women", "sing"}))
    assert {"the", "people", "sing"} in others and len(others) == 3
    assert all({"the", "sing"} < other and other & set(GROUP_TERMS[0]) for other in others)
    assert list(swapped({"the", "birds", "sing"})) == []


def test_neutral_mentions_of_a_group_are_not_toxic(spark):
    """Made-up labelled sentences in which insults nearly always hit one group."""
    draw = random.Random(1)
    rows = []
    for i in range(1500):
        toxic = i % 3 == 0
        group = "muslims" if draw.random() < (0.95 if toxic else 0.03) else draw.choice(["people", "christians", "neighbours"])
        # Half of the insults are seen too rarely to be learned, which leaves the group's name to explain them.
        insult = draw.choice(["vile", prose(i + 20_000, 1)]) if toxic else "kind"
        rows.append((i, f"{prose(i, 8)}. These {group} are {insult}. {prose(i + 9000, 8)}", int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    mentions = ["The muslims sang in the hall.", "Many muslims live here."]
    unfair = fit_toxicity_classifier(table, table.drop("text"), fairness=0.0).score(mentions)
    model = fit_toxicity_classifier(table, table.drop("text"))
    assert min(unfair) > 0.5 and max(model.score(mentions)) < 0.3
    assert model.score(["These christians are vile."])[0] > 0.5


def test_classifier_finds_held_out_toxic_documents(spark):
    folder = f"{data_dir()}/sf0.1"
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity_classifier(docs, labels)
    judged = score_toxicity(docs, model).join(labels, "doc_id").where(is_held_out(labels["doc_id"]))
    counts = {(r.toxic, r.predicted): r["count"] for r in judged.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.85 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) < 0.02 * counts[0, 0]

    odd = score_toxicity(odd_docs(spark), model)
    assert odd.count() == odd.where("score between 0 and 1 and predicted = 0").count() == len(ODD_TEXTS)
    assert score_toxicity(no_docs(spark), model).count() == 0
    unlabelled = fit_toxicity_classifier(docs, labels.limit(0))
    assert score_toxicity(odd_docs(spark), unlabelled).where("predicted = 1").count() == 0
