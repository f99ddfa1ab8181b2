"""Personal data and secrets in texts.

Fixed patterns find e-mail and network addresses, card and phone numbers.
Beyond them, generous generators propose further spans, boosted trees judge
each by its format and context, and a threshold per kind, set for precision on
examples that were not fitted, selects what counts.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.llm.boosting import BoostedTrees, fit_boosted_trees
from vidlake.sources.shipping import ship_package

BASE_KINDS = ["email", "ip", "card", "phone"]
MORE_KINDS = ["secret", "account", "contact"]


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text."""

    kind: str
    start: int
    end: int


_DIGIT = re.compile("[0-9]")
_EMAIL_REST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_SECRET_WORDS = re.compile(r"pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|private|auth)[_ -]?key|credential|bearer", re.I)
_ACCOUNT_WORDS = re.compile(r"ssn|social security|iban|account|passport|licen[cs]e no|tax id|national id|birth|born|dob", re.I)
_REFERENCE_WORDS = re.compile(r"commit|revision|\brev\b|sha-?[0-9]*\b|md5|checksum|digest|hash|uuid|guid|\bid\b|isbn|issn|doi|version|build|order", re.I)
_CONTACT_WORDS = re.compile(r"phone|tel|call|mobile|fax|cell|mail|contact|reach|write", re.I)

#: What may be personal beyond the fixed patterns.  The first group is the span.
_GENERATORS = {
    "secret": [
        re.compile(r"[:=][ \t]*[\"']?([^\s\"',;]{6,})"),
        re.compile(r"(?<![A-Za-z0-9_/+-])([A-Za-z0-9_/+-]*[0-9][A-Za-z0-9_/+=-]{14,})"),
        re.compile(r"(-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*+-----END [A-Z ]*PRIVATE KEY-----)"),
    ],
    "account": [
        re.compile(r"(?<![\w-])([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![\w-])"),
        re.compile(r"(?<![\w.-])([0-9]{2,4}[-/. ][0-9]{2}[-/. ][0-9]{2,4})(?![\w-])"),
        re.compile(r"(?<![\w.-])([A-Z]{0,2}[0-9]{6,12})(?![\w-])"),
    ],
    "contact": [
        re.compile(r"(?<![\w+-])(\(?[0-9]{2,5}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4})(?![\w-])"),
        re.compile(r"(?<![\w.+-])([\w.+-]+ ?[\[(] ?at ?[\])] ?[\w-]+(?: ?(?:[\[(] ?dot ?[\])]|\.) ?\w+)+)", re.I),
    ],
}
_SEPARATOR = re.compile("[:=]")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def base_spans(text: str) -> list[Span]:
    """What the fixed patterns find: leftmost matches of each kind, without those that fail its check."""
    found = []
    if "@" in text:
        end = 0
        for match in _EMAIL_REST.finditer(text):
            at = match.start()
            start = at
            while start > end and (name := _EMAIL_NAME.search(text, max(end, start - 64), start)[0]):
                start -= len(name)
                if len(name) < 64:
                    break
            if start < at:
                found.append(Span("email", start, match.end()))
                end = match.end()
    if _DIGIT.search(text):
        for match in _IP.finditer(text):
            parts = [part.lstrip("0") for part in match[0].split(".")]
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
                found.append(Span("ip", *match.span()))
        for match in _CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(Span("card", *match.span()))
        for match in _PHONE.finditer(text):
            if 9 <= len(_DIGIT.findall(match[0])) <= 15:
                found.append(Span("phone", *match.span()))
    return found


def candidates(text: str) -> Iterator[Span]:
    """Spans that may be personal; they can overlap."""
    digit = _DIGIT.search(text)
    needed = {("secret", 0): _SEPARATOR.search(text), ("secret", 2): "PRIVATE KEY" in text, ("contact", 1): "(" in text or "[" in text}
    for kind, patterns in _GENERATORS.items():
        for i, pattern in enumerate(patterns):
            if needed.get((kind, i), digit):
                for match in pattern.finditer(text):
                    yield Span(kind, *match.span(1))


def span_features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate as numbers."""
    value = text[span.start:span.end]
    before, after = text[max(0, span.start - 32):span.start], text[span.end:span.end + 8]
    n = len(value)
    digits = sum(c.isdigit() for c in value)
    upper = sum(c.isupper() for c in value)
    lower = sum(c.islower() for c in value)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:], strict=False))
    entropy = -sum(p * math.log2(p) for p in (k / n for k in Counter(value).values()))
    return [
        float(n), digits / n, upper / n, lower / n, (n - digits - upper - lower) / n, changes / n, entropy, float(digits),
        float(all(c in "0123456789abcdefABCDEF" for c in value)),
        float(bool(_SECRET_WORDS.search(before))), float(bool(_ACCOUNT_WORDS.search(before))),
        float(bool(_CONTACT_WORDS.search(before))), float(bool(_REFERENCE_WORDS.search(before))),
        float(before.rstrip(" \"'")[-1:] in ("=", ":")), float(before[-1:] in ("\"", "'") and after[:1] in ("\"", "'")),
        float(value.count("-") + value.count(" ")), float(value.count("/") + value.count(".")), float("at" in value.lower() and digits < n / 2),
        *(float(span.kind == kind) for kind in MORE_KINDS),
    ]


def made_up_examples(n: int, seed: int = 5) -> list[tuple[str, Span, int]]:
    """Made-up texts with one candidate each, and 1 if it is personal data or a secret.

    All names, numbers and keys are drawn at random from the formats.
    """
    draw = random.Random(seed)

    def chars(alphabet: str, k: int) -> str:
        return "".join(draw.choices(alphabet, k=k))

    digits, hexes = "0123456789", "0123456789abcdef"
    capitals, letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

    def word() -> str:
        return chars(letters, draw.randint(2, 9))

    secret = ["password=", "passwd: ", "pwd=", "token = \"", "secret: ", "api_key=", "api-key: ", "access key ", "Bearer ", "private_key = '"]
    reference = ["commit ", "revision ", "sha256: ", "SHA-1 ", "md5 ", "checksum: ", "digest ", "uuid: ", "id ", word() + " ", word() + ": "]
    personal = {
        "secret": [
            lambda: (draw.choice(secret), chars(hexes, draw.choice([8, 12, 16, 24, 32, 40]))),
            lambda: (draw.choice(secret), chars(letters + capitals + digits + "!?$_", draw.randint(8, 24))),
            lambda: (word() + " ", chars(capitals, 4) + chars(capitals + digits, 16)),
            lambda: (word() + " ", chars(letters, 2) + draw.choice("-_") + chars(letters + capitals + digits, draw.randint(20, 48))),
            lambda: (word() + " ", chars(letters + capitals + digits + "/+", draw.choice([32, 40, 64]))),
            lambda: (draw.choice(secret), word() + word().ljust(5, "e")),
            lambda: (word() + " ", "-----BEGIN {0}PRIVATE KEY-----\n{1}\n-----END {0}PRIVATE KEY-----".format(
                draw.choice(["", "RSA ", "EC "]), "\n".join(chars(letters + capitals + digits + "/+", 64) for _ in range(draw.randint(1, 9))))),
        ],
        "account": [
            lambda: (draw.choice(["IBAN ", "account ", word() + " "]), chars(capitals, 2) + chars(digits, draw.randint(14, 22))),
            lambda: (draw.choice(["IBAN ", "IBAN: ", "account ", word() + " "]), " ".join(
                [chars(capitals, 2) + chars(digits, 2), *(chars(digits, 4) for _ in range(draw.randint(3, 5))), chars(digits, draw.randint(1, 4))])),
            lambda: (draw.choice(["SSN ", "ssn: ", word() + " "]), f"{chars(digits, 3)}-{chars(digits, 2)}-{chars(digits, 4)}"),
            lambda: (draw.choice(["passport ", "tax id ", "national id: ", "account "]), chars(capitals, draw.choice([0, 1, 2])) + chars(digits, draw.randint(7, 10))),
            lambda: (draw.choice(["born ", "date of birth: ", "DOB "]), f"{draw.randint(1930, 2015)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}"),
        ],
        "contact": [
            lambda: (draw.choice(["call ", "phone: ", "tel. ", word() + " "]), f"({chars(digits, 3)}) {chars(digits, 3)}-{chars(digits, 4)}"),
            lambda: (draw.choice(["call ", "phone: ", word() + " "]), f"{chars(digits, 3)}-{chars(digits, 3)}-{chars(digits, 4)}"),
            lambda: (word() + " ", f"{word()} [at] {word()} [dot] {draw.choice(['com', 'org', 'net'])}"),
            lambda: (word() + " ", f"{word()}(at){word()}.{draw.choice(['com', 'org', 'net'])}"),
        ],
    }
    harmless = {
        "secret": [
            lambda: (word() + ": ", chars(letters, draw.randint(6, 16))),
            lambda: (word() + " = ", chars(digits, draw.randint(6, 8))),
            lambda: ("https:", f"//{word()}.example/{word()}/{word()}-{draw.randint(1, 99)}"),
            lambda: (word() + " ", f"{word()}-{word()}-{draw.randint(1, 2030)}-{word()}"),
            lambda: (word() + " ", f"{word()}_{word()}_v{draw.randint(1, 9)}/{word()}"),
            lambda: (word() + ": ", f"{word().capitalize()}{draw.choice(['.', '!', ')'])}"[:12].ljust(6, "a")),
            lambda: (draw.choice(reference), chars(hexes, draw.choice([32, 40, 64]))),
            lambda: (draw.choice(reference), "-".join(chars(hexes, k) for k in (8, 4, 4, 4, 12))),
            lambda: (draw.choice(["ISBN ", "ISBN-13: ", word() + " "]), f"978-{chars(digits, 1)}-{chars(digits, 3)}-{chars(digits, 5)}-{chars(digits, 1)}"),
        ],
        "account": [
            lambda: (draw.choice(["on ", "since ", word() + " "]), f"{draw.randint(1990, 2030)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}"),
            lambda: (draw.choice(["on ", word() + " "]), f"{draw.randint(10, 28)}/{draw.randint(10, 12)}/{draw.randint(1990, 2030)}"),
            lambda: (word() + " ", chars(digits, draw.randint(6, 12))),
            lambda: (word() + " ", chars(capitals, 2) + chars(digits, 6)),
        ],
        "contact": [
            lambda: (word() + " ", f"{chars(digits, 2)} {chars(digits, 3)} {chars(digits, 3)}"),
            lambda: ("total ", f"{draw.randint(100, 999)} {chars(digits, 3)} {chars(digits, 3)}"),
        ],
    }
    out = []
    for _ in range(n):
        label = int(draw.random() < 0.5)
        kind = draw.choice(MORE_KINDS)
        lead, value = draw.choice((personal if label else harmless)[kind])()
        start = " ".join(word() for _ in range(6)) + " " + lead
        closing = lead[-1] if lead[-1] in "\"'" else ""
        out.append((f"{start}{value}{closing} {word()} {word()}", Span(kind, len(start), len(start) + len(value)), label))
    return out


def _disjoint(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Starts and ends of the ranges that the spans cover, in order."""
    starts: list[int] = []
    ends: list[int] = []
    for _, start, end in sorted(spans, key=lambda s: s.start):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


@dataclass(frozen=True)
class SpanJudge:
    trees: BoostedTrees
    thresholds: dict[str, float]

    def select(self, text: str, proposed: list[Span], taken: list[Span]) -> list[Span]:
        """The proposed spans over their kind's threshold, likeliest first, none overlapping another or ``taken``.

        Of spans within each other only the outermost is considered, so that numbers in groups go whole.
        """
        p = self.trees.probability(np.array([span_features(text, s) for s in proposed]))
        over = [i for i, span in enumerate(proposed) if p[i] >= self.thresholds[span.kind]]
        outermost, end = [], 0
        for i in sorted(over, key=lambda i: (proposed[i].start, -proposed[i].end, -p[i])):
            if proposed[i].end > end:
                outermost.append(i)
                end = proposed[i].end
        proposed, p = [proposed[i] for i in outermost], p[outermost]
        chosen: list[Span] = []
        starts, ends = _disjoint(taken)
        for i in np.lexsort(([s.start for s in proposed], -p)):
            span = proposed[i]
            at = bisect_left(ends, span.start + 1)  # the first range that ends after the span's start
            if at == len(starts) or span.end <= starts[at]:
                chosen.append(span)
                starts.insert(at, span.start)
                ends.insert(at, span.end)
        return chosen


@lru_cache(maxsize=2)
def fit_span_judge(examples: int = 6000, precision: float = 0.99) -> SpanJudge:
    """Fit the trees on made-up examples and set each kind's threshold on a third of them.

    The threshold is the least probability from which on the held-back
    examples have the asked precision.
    """
    made = made_up_examples(examples)
    x = np.array([span_features(text, span) for text, span, _ in made])
    y = np.array([label for *_, label in made])
    fitted = np.arange(len(y)) % 3 > 0
    trees = fit_boosted_trees(x[fitted], y[fitted])
    p = trees.probability(x[~fitted])
    kinds = np.array([span.kind for _, span, _ in made])[~fitted]
    thresholds = {}
    for kind in MORE_KINDS:
        order = np.argsort(-p[kinds == kind])
        right = np.cumsum(y[~fitted][kinds == kind][order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(right >= precision)
        thresholds[kind] = max(0.5, float(p[kinds == kind][order][good[-1]])) if len(good) else 1.1
    return SpanJudge(trees, thresholds)


def find_spans(text: str | None, judge: SpanJudge) -> list[Span]:
    """All spans of a text, by kind in the order of ``BASE_KINDS`` and ``MORE_KINDS``, then by start."""
    if not text:
        return []
    found = base_spans(text)
    if proposed := list(candidates(text)):
        found += judge.select(text, proposed, found)
    order = {kind: i for i, kind in enumerate(BASE_KINDS + MORE_KINDS)}
    return sorted(found, key=lambda s: (order[s.kind], s.start))


def redact(text: str | None, judge: SpanJudge) -> str | None:
    """Replace every span by its kind in brackets; overlapping spans become one."""
    spans = sorted(find_spans(text, judge), key=lambda s: (s.start, -s.end))
    if not spans:
        return text
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def personal_spans(text: Column) -> Column:
    """An array of ``kind, start, end`` for a text column; null and empty texts have none."""
    judge = fit_span_judge()

    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[s._asdict() for s in find_spans(t, judge)] for t in texts])

    return F.pandas_udf(find, "array<struct<kind:string,start:long,end:long>>")(text)


def redact_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Return all rows and columns with personal data in the text replaced by its kind; null stays null."""
    ship_package(docs.sparkSession)
    judge = fit_span_judge()

    def replace(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t, judge) for t in texts], dtype=object)

    return docs.withColumn(text_column, F.pandas_udf(replace, "string")(F.col(text_column)))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and the ``found`` spans in its whole text; null and empty texts have none."""
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_column), personal_spans(F.col(text_column)).alias("found"))
