"""Personal data in texts: strict patterns, and boosted trees for what patterns alone cannot decide.

Mail and IP addresses, card and phone numbers that pass their checks are always found. Beyond those,
generous patterns propose further spans, which may overlap: numbers written in other ways, spelled-out
mail addresses, account numbers, passwords and keys. Gradient-boosted trees score each by its format
and the words before it. They are trained by Spark on made-up examples, and the threshold is the
lowest that keeps ``PRECISION`` on examples held out from training. Positions are code points, ends exclusive.
"""

from __future__ import annotations

import random
import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

KINDS = ["email", "ip", "card", "phone", "account", "secret"]
EXAMPLES = 4000
PRECISION = 0.99
SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"

# Whole runs are consumed even where no address follows, so that long runs take linear time.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"([0-9]++)(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_PROPOSALS = [
    ("email", re.compile(r"(?<![\w.+-])[\w.+-]++ ?(?:@|[(\[]at[)\]]| at ) ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?| dot )[\w-]{2,}+)++")),
    ("email", re.compile(r"(?<![\w.+-])[\w.+-]++ ?(?:@|[(\[]at[)\]]| at ) ?[\w-]++(?: ?(?:\.|[(\[]dot[)\]]| dot ) ?[\w-]{2,}+)++")),
    ("phone", re.compile(r"(?<![\w.+-])[+(]?[0-9][0-9 ()./-]{5,18}[0-9](?![\w-])")),
    ("account", re.compile(r"\b(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{9,18})\b")),
    ("secret", re.compile(r"(?:(?<=[=:\"'])|(?<=[=:] ))[^\s\"']{6,}+|(?<![\w/+=-])[\w/+-]{12,}+")),
]
"""Patterns by kind. The second one for mail addresses also allows spaces beside a dot, where a sentence may end."""
_PLACE = re.compile(r"(?i)(?:more|available|online|found|us|look|live|hosted|here|visit|out|site|is|are|it) at ")
_NAMED = re.compile(r"(?i)(?:pass|pwd|token|secret|key|auth)\w*[\"']?\s?[=:]+\s?[\"']?$")
_CUES = {
    "secret": re.compile(r"(?i)pass|pwd|token|secret|key|bearer|auth"),
    "contact": re.compile(r"(?i)call|phone|tel|fax|mobile|cell|contact|mail|write|reach"),
    "account": re.compile(r"(?i)ssn|social|iban|account|passport|tax id"),
    "other": re.compile(r"(?i)version|page|isbn|order|part|item|build|commit|sha|md5|year|id=|http|www|[$€£%]"),
}


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Strict matches by kind and start: leftmost ones that do not overlap; failed checks drop a match."""
    spans = []
    if "@" in text:
        spans += [("email", *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    for m in _IP.finditer(text) if "." in text else ():
        if m[2] and all(len(part := x.lstrip("0")) <= 3 and int(part or 0) <= 255 for x in m.groups()):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def proposals(text: str) -> list[tuple[str, int, int]]:
    """Every span that might be personal data, each once; they may overlap."""
    return list(dict.fromkeys((kind, *m.span()) for kind, pattern in _PROPOSALS for m in pattern.finditer(text)))


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of the span, and which cue words stand in the 24 characters before it."""
    span, before = text[start:end], text[max(0, start - 24) : start]
    digits, letters = sum(c.isdigit() for c in span), sum(c.isalpha() for c in span)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:]))
    values = [
        *(kind == k for k in KINDS),
        len(span),
        digits,
        digits / len(span),
        letters / len(span),
        sum(c.isupper() for c in span) / len(span),
        len(set(span)) / len(span),
        changes,
        len(re.findall("[0-9]+", span)),
        max(map(len, re.findall("[0-9]+", span)), default=0),
        span[0] in "+(",
        "@" in span or "dot" in span or "(at)" in span or "[at]" in span,
        re.fullmatch("[0-9a-f]+", span) is not None,
        span.count(" "),
        ". " in span or " ." in span,
        _PLACE.match(span) is not None,
        _NAMED.search(before) is not None,
        before.endswith(("=", ":", '"', "'", "= ", ": ")),
        *(pattern.search(before) is not None for pattern in _CUES.values()),
    ]
    return [float(value) for value in values]


def made_up_examples(n: int, seed: int = 1) -> list[tuple[list[float] | None, float]]:
    """Features and labels (1: personal) of spans in invented sentences, half of them personal.

    Personal data that no pattern proposes has no features: it is always missed.
    """
    draw = random.Random(seed)
    pick, some = draw.choice, lambda chars, k: "".join(draw.choices(chars, k=k))
    digits, alphanumeric = string.digits, string.ascii_letters + string.digits
    word = lambda: some(string.ascii_lowercase, draw.randint(2, 11))
    num = lambda *sizes: [some("123456789", 1) + some(digits, k - 1) for k in sizes]
    secret_name = lambda: pick(["password", "token", "secret", "api_key", "pwd", "auth key"]) + pick(["=", ": ", ' = "', ":"])
    personal = [
        lambda: (pick(["call ", "phone ", "tel. ", "", ""]), pick([" ", "-", "."]).join(num(3, 3, 4))),
        lambda: (pick(["mobile ", "fax: ", ""]), "({}) {}-{}".format(*num(3, 3, 4))),
        lambda: (pick(["write to ", "mail ", ""]), f"{word()}{pick(['(at)', ' at ', '[at]', ' (at) '])}{word()}{pick([' dot ', '(dot)', ' [dot] '])}com"),
        lambda: (pick(["write to ", "mail ", "", ""]), f"{word()}{pick([' at ', ' @ ', '(at)', ' [at] '])}{word()}.{pick(['com', 'org', 'net', 'de'])}"),
        lambda: (pick(["write to ", "mail ", "", ""]), f"{word()}{pick('éñüø')}@{word()}.{pick(['com', 'org', 'net', 'de'])}"),
        lambda: (pick(["ssn ", "social security ", ""]), "-".join(num(3, 2, 4))),
        lambda: (pick(["iban ", "account ", ""]), some(string.ascii_uppercase, 2) + some(digits, 2) + " " + " ".join(num(4, 4, 4, 4))),
        lambda: (secret_name(), some(alphanumeric, draw.randint(8, 40))),
        lambda: (secret_name(), some(alphanumeric + "+/", draw.randint(41, 600))),
        lambda: (secret_name(), some(pick([string.ascii_letters, string.ascii_lowercase]), draw.randint(8, 40))),
        lambda: (secret_name(), some("0123456789abcdef", draw.randint(12, 40))),
        lambda: (pick(["", "key "]), pick(["AKIA", "ASIA"]) + some(string.ascii_uppercase + digits, 16)),
    ]
    plain = [
        lambda: (pick(["version ", "build ", ""]), ".".join(num(1, 1, 2))),
        lambda: (pick(["on ", "since ", ""]), pick(["-", "/", "."]).join([str(draw.randint(1900, 2040)), some("01", 2), some("012", 2)])),
        lambda: (pick(["isbn ", "order ", "part ", "item "]), pick(["-", "", " "]).join(num(3, 1, 4, 4, 1))),
        lambda: (pick(["$", "about ", "page ", ""]), pick([" ", ".", ""]).join(num(2, 3, 3))),
        lambda: (pick(["from ", "years ", ""]), f"{draw.randint(1800, 2040)}-{draw.randint(1800, 2040)}"),
        lambda: (pick(["", "the "]), word() + pick(["-", "_", "", "/"]) + word() + word()),
        lambda: (pick(["", "http://"]), f"www/{word()}/{word()}/{some(digits, 3)}"),
        lambda: ("", f"{word()} at {word()} {word()}. {word()}"),
        lambda: ("", f"{pick([str.title, str.lower])(word())} at {word()}. {word().title()}{pick(['', '. ' + word().title()])}"),
        lambda: (pick(["", ". ", ", ", '"', ": ", "call ", "write ", "mail ", "tel"]), pick([str.title, str.upper, str.lower])(some(pick(["etaoinshrdlu", string.ascii_lowercase]), draw.randint(6, 24)))),
        lambda: ("", f"{pick(['more', 'available', 'online', 'found', 'us', 'look', 'is'])} at {word()}.{pick(['com', 'org', 'net', 'de'])}"),
        lambda: (pick(["commit ", "sha ", "md5 "]), some("0123456789abcdef", pick([32, 40]))),
        lambda: (pick([": ", "= ", '"', "'"]), word() + word()),
    ]
    examples = []
    while len(examples) < n:
        label = len(examples) % 2
        before, span = pick(personal if label else plain)()
        lead = f"{word()} {word()} {before}"
        text = f"{lead}{span}{pick([' ', '. ', chr(34), ', '])}{word()}"
        overlapping = [p for p in proposals(text) if p[1] < len(lead) + len(span) and p[2] > len(lead)]
        exact = [p for p in overlapping if abs(p[1] - len(lead)) <= 1 and abs(p[2] - len(lead) - len(span)) <= 1]
        if found := exact if label else overlapping:
            examples.append((features(text, *pick(found)), float(label)))
        elif label:
            examples.append((None, 1.0))
    return examples


@dataclass
class Trees:
    """A trained forest as nested (feature, threshold, left, right) tuples with leaf values."""

    trees: list[tuple[float, object]]
    threshold: float = 0.0

    def margins(self, rows: np.ndarray) -> np.ndarray:
        def value(node: object) -> np.ndarray | float:
            if isinstance(node, float):
                return node
            feature, split, left, right = node
            return np.where(rows[:, feature] <= split, value(left), value(right))

        return sum((weight * value(tree) for weight, tree in self.trees), np.zeros(len(rows)))


def read_trees(description: str) -> list[tuple[float, object]]:
    """The trees of a fitted model, from the text that Spark describes them with."""
    lines = iter(line.strip() for line in description.splitlines()[1:] if line.strip())

    def node() -> object:
        line = next(lines)
        if line.startswith("Predict"):
            return float(line.split()[1])
        feature, split = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        left = node()
        next(lines)  # Else
        return int(feature), float(split), left, node()

    return [(float(re.search(r"weight (\S+?)\)", line)[1]), node()) for line in lines]


def train(spark: SparkSession, examples: int = EXAMPLES, precision: float = PRECISION) -> Trees:
    """Fit on half of the examples; on the other half, find the lowest threshold of that precision."""
    made = [example for example in made_up_examples(examples) if example[0]]
    fit, held_out = made[: len(made) // 2], made[len(made) // 2 :]
    rows = spark.createDataFrame(fit, "features array<double>, label double").coalesce(1)
    rows = rows.select(array_to_vector("features").alias("features"), "label")
    model = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=1).fit(rows)
    forest = Trees(read_trees(model.toDebugString))
    margins, labels = forest.margins(np.array([f for f, _ in held_out])), np.array([y for _, y in held_out])
    precise = [m for m in np.unique(margins) if labels[margins >= m].mean() >= precision]
    forest.threshold = float(min(precise, default=np.inf))
    return forest


def find(text: Column | str, forest: Trees) -> Column:
    """All spans of each whole text, by kind (in the order of ``KINDS``) and start; null texts have none.

    ``base`` marks the strict matches. Proposals that overlap those, or a better proposal, are dropped.
    """

    def spans_of(texts: list[str]) -> list[list[dict]]:
        base = [base_spans(x) for x in texts]
        proposed = [(i, p) for i, x in enumerate(texts) for p in proposals(x)]
        chosen: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        taken = {i: bytearray(len(texts[i])) for i, _ in proposed}  # 1 where a span holds the character
        for i, marks in taken.items():
            for _, start, end in base[i]:
                marks[start:end] = b"\1" * (end - start)
        if proposed:
            margins = forest.margins(np.array([features(texts[i], *p) for i, p in proposed]))
            for at in np.argsort(-margins, kind="stable"):
                i, (kind, start, end) = proposed[at]
                if margins[at] < forest.threshold:
                    break
                if 1 not in taken[i][start:end]:
                    taken[i][start:end] = b"\1" * (end - start)
                    chosen[i].append((kind, start, end))
        out = []
        for strict, more in zip(base, chosen, strict=True):
            every = [(KINDS.index(k), a, b, True) for k, a, b in strict] + [(KINDS.index(k), a, b, False) for k, a, b in more]
            out.append([{"kind": KINDS[k], "start": a, "end": b, "base": strict} for k, a, b, strict in sorted(every)])
        return out

    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])

    @F.arrow_udf(SPANS)
    def personal_spans(texts: pa.Array) -> pa.Array:
        parts = [spans_of([x or "" for x in texts.slice(at, 256).to_pylist()]) for at in range(0, len(texts), 256)]
        return pa.array([spans for part in parts for spans in part], pa.list_(kind))

    return personal_spans(text)


@F.arrow_udf(StringType())
def _redacted(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts, spans, strict=True):
        text, at, parts = text.as_py(), 0, []
        for span in sorted(found.as_py() or (), key=lambda s: (s["start"], -s["end"])):
            if span["end"] > at:
                parts += [text[at : span["start"]], f"[{span['kind'].upper()}]"] if span["start"] >= at else []
                at = span["end"]
        out.append("".join([*parts, text[at:]]) if parts else text)
    return pa.array(out, pa.string())


def redact(documents: DataFrame, forest: Trees) -> DataFrame:
    """``documents`` with every span in ``text`` replaced by its kind in brackets; null stays null."""
    text = F.col("text").cast("string")
    return documents.withColumn("text", _redacted(text, find(text, forest)))
