"""Personal data in texts, found by labelers that vote and a span classifier trained on their votes.

Patterns propose spans. Labelers (format, gazetteer, context and checksum rules) vote on every span for or
against it. Expectation-maximisation estimates how reliable each labeler is, without any labelled
data; the estimated truth then trains a logistic classifier over votes and shape, which decides on
spans that only loose patterns found. Spans of the strict patterns always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import read_input
from matchlake.llm.staging import stage

KINDS = ["email", "ip", "card", "phone", "secret"]
_EMAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_EMAIL_RUN = re.compile(r"[A-Za-z0-9._%+@-]++")
_LOOSE = [
    ("email", re.compile(r"\b[A-Za-z0-9._%+-]{2,64} ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]{2,63}(?: ?[(\[](?:dot|DOT)[)\]] ?[A-Za-z0-9-]{2,63})+\b")),
    ("phone", re.compile(r"(?<![\w.+-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![\w-]|\.[0-9])")),
    ("secret", re.compile(r"(?<![A-Za-z0-9_/+=-])[A-Za-z0-9_/+-]{16,}+")),
]
# Words that announce personal data, in the four languages of the corpora this was written for.
CONTEXT = {
    "email": "mail email contact write correo courriel kontakt",
    "phone": "phone tel telephone call mobile fax telefon teléfono téléphone handy",
    "secret": "password passwd token secret key apikey passwort contraseña",
}
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "xoxb", "xoxp", "sk_live", "sk_test", "AIza")
_CONTEXT = {kind: re.compile(rf"(?i)\b(?:{'|'.join(words.split())})\b[\s:=\"']*$") for kind, words in CONTEXT.items()}
LABELERS = 5
_SPAN = pa.struct([("kind", pa.int32()), ("begin", pa.int64()), ("end", pa.int64()), ("pattern", pa.int32())])
SPANS = "array<struct<kind int, begin long, end long, pattern int>>"


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left: all that may stand before an ``@``, and a domain with a dot after it.

    Goes from one ``@`` to the next, so a long word is read once, whatever stands around it.
    """
    for run in _EMAIL_RUN.finditer(text):
        begin = run.start()
        at = text.find("@", begin, run.end())
        while at >= 0:
            domain = _EMAIL_DOMAIN.match(text, at + 1) if at > begin else None
            if domain:
                yield begin, domain.end()
            begin = domain.end() if domain else at + 1
            at = text.find("@", begin, run.end())


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, begin, end)`` of addresses, cards and phone numbers in their usual form."""
    found = []
    if "@" in text:
        found += [(0, begin, end) for begin, end in _emails(text)]
    found += [(1, m.start(), m.end()) for m in IP.finditer(text) if all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, m.start(), m.end()))
    if "+" in text:
        found += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _votes(kind: int, span: str, before: str, strict: bool) -> list[int]:
    """For (1), against (-1) or no opinion (0): format, context, known prefix, character mix, variety."""
    name, digits = KINDS[kind], sum(c.isdigit() for c in span)
    context = _CONTEXT.get(name)
    letters = sum(c.isalpha() for c in span)
    mixed = min(digits, letters) >= 3 if name == "secret" else 9 <= digits <= 15 if name == "phone" else True
    return [
        1 if strict else 0,
        1 if context and context.search(before) else 0,
        1 if span.startswith(KEY_PREFIXES) else 0,
        1 if mixed else -1,
        1 if len(set(span)) > min(len(span), 256) ** 0.5 + 2 else -1,  # an alphabet ends, however long the key
    ]


def _pattern(kind: int, votes: list[int]) -> int:
    """Kind and votes as one number."""
    for vote in votes:
        kind = kind * 3 + vote + 1
    return kind


def proposed_spans(text: str) -> tuple[list[dict], list[dict]]:
    """Strict spans, and loose ones that overlap none of them, with the votes on each."""
    strict = strict_spans(text)
    taken = bytearray(len(text))
    for _, b, e in strict:
        taken[b:e] = b"\1" * (e - b)
    loose = []
    for name, expression in _LOOSE:
        for m in expression.finditer(text):
            b, e = m.span()
            if taken.find(1, b, e) < 0:
                loose.append((KINDS.index(name), b, e))
                taken[b:e] = b"\1" * (e - b)

    def described(spans, is_strict):
        return [
            {"kind": k, "begin": b, "end": e, "pattern": _pattern(k, _votes(k, text[b:e], text[max(0, b - 30) : b], is_strict))}
            for k, b, e in sorted(spans, key=lambda s: (s[1], s[0]))
        ]

    return described(strict, True), described(loose, False)


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [
            proposed_spans(t) if t and _MAY_HOLD.search(t) else ([], []) for t in batch["text"].to_pylist()
        ]
        columns = [*batch.columns, pa.array([f[0] for f in found], pa.list_(_SPAN)), pa.array([f[1] for f in found], pa.list_(_SPAN))]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "strict_spans", "loose_spans"])


_MAY_HOLD = re.compile(r"[0-9@]|[(\[](?:at|AT)[)\]]|[A-Za-z0-9_/+-]{16}")  # what every pattern needs


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that each vote pattern marks personal data, by expectation-maximisation.

    Labelers are taken to err independently. ``votes`` has a row per pattern, ``counts`` how many
    spans have it.
    """
    belief = np.clip(0.5 + 0.2 * votes.sum(1), 0.05, 0.95)
    for _ in range(rounds):
        weights = np.stack([(1 - belief) * counts, belief * counts])
        logit = np.log((weights[1].sum() + 1) / (weights[0].sum() + 1))
        for k in range(votes.shape[1]):
            for vote in (-1, 0, 1):
                at = votes[:, k] == vote
                false, true = (weights[:, at].sum(1) + 1) / (weights.sum(1) + 3)
                logit = logit + at * np.log(true / false)
        belief = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return belief


def _fit_logistic(features: np.ndarray, truth: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Chances by ridge logistic regression (Newton steps) on weighted soft labels."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (counts * (truth - chance)) - weights
        curve = (features * (counts * chance * (1 - chance))[:, None]).T @ features + np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def train_span_classifier(spans: DataFrame) -> dict[int, float]:
    """Chance that a span is personal data, for each pattern of kind and votes seen.

    ``spans`` has a ``pattern`` per span. All of them count; only the table of patterns, at most
    ``len(KINDS) * 3 ** LABELERS`` rows, reaches the driver.
    """
    rows = spans.groupBy("pattern").count().orderBy("pattern").collect()
    if not rows:
        return {}
    patterns, counts = np.array([r["pattern"] for r in rows]), np.array([r["count"] for r in rows], float)
    votes = np.stack([patterns // 3**k % 3 - 1 for k in reversed(range(LABELERS))], 1)
    kinds, chances = patterns // 3**LABELERS, np.zeros(len(patterns))
    features = np.column_stack([np.ones(len(votes)), votes == 1, votes == -1]).astype(float)
    for kind in np.unique(kinds):  # a labeler may be sound on one kind of span and useless on another
        own = kinds == kind
        chances[own] = _fit_logistic(features[own], reliabilities(votes[own], counts[own]), counts[own])
    return dict(zip(patterns.tolist(), chances.tolist()))


def find_personal_data(docs: DataFrame, threshold: float = 0.5, keep_text: bool = True) -> DataFrame:
    """Add ``strict_spans`` and ``found_spans`` (all spans, by begin and kind) to every row of ``docs``.

    A span has ``kind`` (place in ``KINDS``), ``begin`` and ``end`` in code points. NULL and empty texts
    have none. Rows are judged one by one, so repeats and NULL ids pass through; all columns
    stay as they are, but for ``text`` if ``keep_text`` is false, and for columns with the names of the spans, which are
    replaced. Spans are unknown to a corpus without any: then only strict ones are found.
    """
    docs = docs.drop("strict_spans", "loose_spans", "found_spans")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    proposed = docs.mapInArrow(_propose, f"{fields}, strict_spans {SPANS}, loose_spans {SPANS}")
    proposed = stage(proposed if keep_text else proposed.drop("text"))
    spans = proposed.select(F.explode(F.concat("strict_spans", "loose_spans")).alias("span")).select("span.pattern")
    accepted = [p for p, chance in train_span_classifier(spans).items() if chance >= threshold]
    more = F.filter("loose_spans", lambda s: s["pattern"].isin(accepted))
    ordered = F.array_sort(
        F.transform(F.concat("strict_spans", more), lambda s: F.struct(s["begin"], s["kind"], s["end"])))
    return proposed.withColumn(
        "found_spans", F.transform(ordered, lambda s: F.struct(s["kind"], s["begin"], s["end"]))).drop("loose_spans")


def mask(docs: DataFrame) -> DataFrame:
    """Replace every found span of ``text`` by its kind in square brackets; drops the span columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for i, spans in enumerate(batch["found_spans"].to_pylist()):
                parts, at = [], 0
                for s in spans or ():
                    if s["begin"] >= at:
                        parts += [texts[i][at : s["begin"]], f"[{KINDS[s['kind']]}]"]
                        at = s["end"]
                if parts:
                    texts[i] = "".join([*parts, texts[i][at:]])
            out = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            yield out.select([n for n in out.schema.names if n not in ("strict_spans", "found_spans")])

    fields = [f for f in docs.schema.fields if f.name not in ("strict_spans", "found_spans")]
    return docs.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields))


def _listed(column: str):
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", names[s["kind"]], s["begin"], s["end"])), ",")


def run_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table: counts, and where each span lies."""
    texts = read_input(spark, sf_dir, "documents").select("doc_id", "text")
    proposed = find_personal_data(texts, keep_text=False)
    def count(kind: int):
        of_kind = F.filter("strict_spans", lambda span: span["kind"] == kind)
        return F.size(of_kind).cast("long").alias(f"n_{KINDS[kind]}")

    counts = [count(kind) for kind in range(KINDS.index("secret"))]
    return proposed.select(
        "doc_id", *counts, F.sha2(_listed("strict_spans"), 256).alias("base_sha256"), _listed("found_spans").alias("spans"))
