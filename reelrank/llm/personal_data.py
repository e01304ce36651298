"""Personal data in texts: fixed patterns, and spans found by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers. Beyond those,
candidate spans (credentials, names, national id numbers) are judged by labelers that look
at different things: a regex on the span's form, a gazetteer, and the words before it.
Each votes for, against or not at all, and none is reliable. Expectation-maximisation
estimates each labeler's reliability from where they agree, over all candidates of the corpus,
and gives every candidate a probability. These probabilities train a logistic classifier on
the votes and on the span's properties, whose verdict decides.

Votes and properties are a few small numbers, so the corpus boils down to a table with a row
for each combination that occurs. Learning works on that table, whatever the corpus' size.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.tables import read_table, stored
from reelrank.llm.words import in_slices

FIXED = ("email", "ip", "card", "phone")
ADDED = ("secret", "name", "national_id")
BEFORE = 40  # characters before a span that its context labeler reads
LABELERS = 3
PROPERTIES = 3
# P(against), P(none) and P(for) of each labeler for a harmless span, before anything is learned, and
# in reverse for personal data. Words that name what follows say more than its form.
STARTS = ((0.5, 0.3, 0.2), (0.5, 0.3, 0.2), (0.65, 0.3, 0.05))

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# runs are possessive and begin at their first digit: no text takes time beyond its length
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Beginnings of well-known credentials, frequent given names, and codes of countries with IBANs.
_GAZETTEERS = {
    "secret": ("AKIA", "ASIA", "ghp_", "gho_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-", "AIza", "eyJ"),
    "name": ("Alice", "Anna", "Anne", "Carlos", "Carmen", "David", "Emma", "Hans", "James", "Jean", "John", "José", "Juan",
             "Julia", "Karl", "Laura", "Linda", "Louis", "Lucia", "Maria", "Marie", "Mary", "Michael", "Paul", "Peter",
             "Pierre", "Robert", "Sarah", "Sophie", "Thomas", "William"),
    "national_id": ("AT", "BE", "CH", "DE", "ES", "FR", "GB", "IE", "IT", "LU", "NL", "PL", "PT", "SE"),
}
# A capitalised word in any alphabet that has capitals.
_UPPER, _LOWER = ("".join(c for c in map(chr, range(1 << 16)) if is_case(c)) for is_case in (str.isupper, str.islower))
_CAPITALISED = f"[{_UPPER}][{_LOWER}]{{1,20}}"

_CANDIDATES = {
    "secret": re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+=*+"),
    # after a word that announces a name, or beginning with a frequent given name
    "name": re.compile(rf"\b(?:(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|M|Sr|Sra|name|Name|called|by|from)[.:]? "
                       rf"({_CAPITALISED} {_CAPITALISED})|((?:{'|'.join(_GAZETTEERS['name'])}) {_CAPITALISED}))\b"),
    "national_id": re.compile(r"(?<![0-9A-Za-z-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30})(?![0-9A-Za-z-])"),
}
_FORMS = {
    "secret": re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{20,})\Z"),
    "name": re.compile(f"[{_UPPER}][{_LOWER}]{{2,}} [{_UPPER}][{_LOWER}]{{2,}}\\Z"),
    "national_id": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\Z|[A-Z]{2}[0-9]{2}"),
}
# Words just before a span that speak for it, and for something harmless of the same form.
_FOR = {
    "secret": re.compile(r"(?i)(?:token|passw(?:or)?d|secret|api.?key|credential|bearer|auth\w*)\W{0,6}\Z"),
    "name": re.compile(r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?|[Nn]ame(?: is)?|called)[.:]? \Z"),
    "national_id": re.compile(r"(?i)(?:ssn|social security\w*|iban|account|tax id|national id)\W{0,6}(?:no\W*|number\W*)?\Z"),
}
_AGAINST = re.compile(r"(?i)(?:sha-?\d*|md5|commit|checksum|digest|revision|version|build|isbn|order|invoice|file|https?:\S*)\W{0,4}\Z")


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the fixed patterns as (kind, start, end), leftmost and disjoint within a kind."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = _local_start(text, end, at)
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append(("phone", *match.span()))
    return found


def _local_start(text: str, after: int, at: int) -> int:
    size = 64
    while True:  # the run of address characters before the @, however long
        first = max(after, at - size)
        start = _LOCAL.search(text, first, at).start()
        if start > first or first == after:
            return start
        size *= 8


def candidate_spans(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, int]]:
    """Further spans with what their labelers say: (kind, start, end, code).

    The code's digits to the base 3 are a vote from each labeler (0 against, 1 none, 2 for),
    then the span's properties. Spans that overlap ``taken`` are left out.
    """
    starts, ends = [], []  # of what is taken, as disjoint stretches in order
    for _, start, end in sorted(taken, key=lambda span: span[1]):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    for kind, pattern in _CANDIDATES.items():
        for match in pattern.finditer(text):
            start, end = match.span(match.lastindex or 0)
            next_taken = bisect_right(ends, start)
            if next_taken < len(starts) and starts[next_taken] < end:
                continue
            span, before = text[start:end], text[max(0, start - BEFORE):start]
            votes = (2 if _FORMS[kind].match(span) else 0,
                     2 if span.startswith(_GAZETTEERS[kind]) else 1,
                     2 if _FOR[kind].search(before) else 0 if _AGAINST.search(before) else 1)
            digits = sum(c.isdigit() for c in span) / len(span)
            properties = (min(len(span) // 20, 2), min(int(digits * 4), 2), ADDED.index(kind))
            code = 0
            for value in votes + properties:
                code = 3 * code + value
            yield kind, start, end, code


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("at", pa.string()), ("code", pa.int32())])
    for whole in batches:
        for batch in in_slices(whole, "text"):
            counts, joined, candidates = [], [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                fixed = fixed_spans(text)
                counts.append([sum(kind == k for kind, _, _ in fixed) for k in FIXED])
                joined.append(",".join(f"{k}:{a}:{b}" for k, a, b in fixed))
                candidates.append([{"at": f"{k}:{a}:{b}", "code": code} for k, a, b, code in candidate_spans(text, fixed)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([c[i] for c in counts], pa.int64()) for i in range(len(FIXED))),
                 pa.array(joined, pa.string()),
                 pa.array([hashlib.sha256(j.encode()).hexdigest() for j in joined], pa.string()),
                 pa.array(candidates, pa.list_(span))],
                names=["doc_id", *(f"n_{k}" for k in FIXED), "fixed", "base_sha256", "candidates"])


def _digits(codes: np.ndarray) -> np.ndarray:
    n = LABELERS + PROPERTIES
    return codes[:, None] // 3 ** np.arange(n - 1, -1, -1) % 3


def estimate(votes: np.ndarray, counts: np.ndarray, starts=STARTS, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation: each row's probability, and P(vote | truth) of each labeler.

    ``votes``: rows of 0 (against), 1 (none) or 2 (for); ``counts``: how often each row occurs.
    It starts from labelers that are right more often than not.
    """
    start = np.array([[s, s[::-1]] for s in starts])  # labeler, truth, vote
    table = start.copy()
    prior, lanes = 0.5, np.arange(votes.shape[1])
    for _ in range(rounds):
        log_odds = np.log(prior / (1 - prior)) + np.log(table[lanes, 1, votes] / table[lanes, 0, votes]).sum(axis=1)
        chance = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        prior = float(np.clip((chance * counts).sum() / counts.sum(), 0.2, 0.8))
        for truth, weight in enumerate((counts * (1 - chance), counts * chance)):
            for vote in range(3):
                # halfway to the start, as labelers err together more often than independent ones would
                seen = weight @ (votes == vote) / max(weight.sum(), 1e-9)
                table[:, truth, vote] = (seen + start[:, truth, vote]) / 2
    return chance, table


def train(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Codes that the final classifier takes for personal data."""
    digits = _digits(codes)
    chance, _ = estimate(digits[:, :LABELERS], counts)
    inputs = np.concatenate([np.ones((len(codes), 1)), *(digits == value for value in range(3))], axis=1).astype(float)
    weights, share = np.zeros(inputs.shape[1]), counts / counts.sum()
    for _ in range(30):  # Newton steps for a logistic regression with a small ridge
        fitted = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (share * (fitted - chance)) + 1e-3 * weights
        curve = (inputs * (share * fitted * (1 - fitted))[:, None]).T @ inputs + 1e-3 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return codes[inputs @ weights > 0]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in whole texts.

    ``docs``: doc_id and text; other columns are not read. Returns a row for each row: doc_id; n_email,
    n_ip, n_card and n_phone, the matches of the fixed patterns; base_sha256, a digest of those
    matches; and spans, an array of kind:start:end in code points, those of the fixed patterns
    first. A null or empty text has none.
    """
    found = stored(docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        + ", ".join(f"n_{k} bigint" for k in FIXED)
        + ", fixed string, base_sha256 string, candidates array<struct<at: string, code: int>>"), "spans")
    seen = (found.select(F.explode("candidates.code").alias("code")).groupBy("code").count()
            .orderBy("code").collect())  # 3 ** 6 rows at most
    taken = train(np.array([r["code"] for r in seen]), np.array([float(r["count"]) for r in seen])) if seen else []
    further = F.filter("candidates", lambda c: c["code"].isin([int(c) for c in taken]))
    fixed = F.when(F.col("fixed") == "", F.array().cast("array<string>")).otherwise(F.split("fixed", ","))
    return found.select("doc_id", *(f"n_{k}" for k in FIXED), "base_sha256",
                        F.concat(fixed, F.transform(further, lambda c: c["at"])).alias("spans"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all documents, spans joined by commas."""
    return find_personal_data(read_table(spark, base_dir, "documents")).withColumn("spans", F.array_join("spans", ","))
