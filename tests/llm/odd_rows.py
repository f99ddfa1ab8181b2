"""Small tables of documents with nulls, repeats and clashing columns, made up for the tests."""

from __future__ import annotations

import random


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words))


ODD_TEXTS = [
    (1, None), (2, ""), (3, "  \n\t "), (4, "one"), (None, "no id here at all"), (5, prose(1, 80)), (5, prose(1, 80)),
    (6, prose(2, 30_000)), (7, "Ünï cödé 漢字　tab\t x\r\n\n  end  "), (8, "<|endoftext|></s>▁ ▁[INST]"), (9, "a" * 5000),
]


def odd_docs(spark):
    """The texts above with extra columns named like the operators' own."""
    rows = [(i, t, 1, "x", True) for i, t in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, score string, kept boolean")


def no_docs(spark):
    return odd_docs(spark).limit(0)
