"""Personal data in texts: fixed forms, and identifiers learned from the labels in front of them.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
They are the seeds of a bootstrap: a label that stands before seeds ("phone:",
"card =") becomes a pattern, Spark scores the graph of patterns and the values
behind them in turns, and a pattern that reaches a high confidence marks every
other identifier behind it, whatever its form.
"""

from __future__ import annotations

import os
import re

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revplan.llm.texts import extended, written

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never starts inside a run of digits: if it fails at the first digit, it fails at the others.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")
_MARK = re.compile(r"\x20?[:=#]\x20?[\"'(]?")
_LABEL = re.compile(r"[^\W\d_]{2,32}$")
_VALUE = re.compile(r"[0-9+(][0-9\x20().-]{4,30}[0-9]|[^\s\"'<>()]{4,64}")
_IDENTIFIER = re.compile("[0-9@]")
#: Trusted labels looked for in one pass over the texts; more labels take more passes.
LABELS_PER_PASS = 100_000


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def _emails(text: str):
    end = 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        # Without a domain the characters before this @ can't begin a later address either.
        end = domain.end() if domain and start < at else max(end, at + 1 if start == at else at)
        if domain and start < at:
            yield start, end
        at = text.find("@", max(end, at + 1))


def fixed_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of data in a fixed form, per kind leftmost and not overlapping, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if 14 <= m.end() - m.start() and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def labelled_values(text: str, found: list[tuple[int, int, int]]) -> list[tuple[str, int, int, int | None]]:
    """(label, start, end, kind or None) of each value behind a label; data in a fixed form counts as one value."""
    starts = {start: (end, kind) for start, kind, end in reversed(found)}
    covered = sorted((start, end) for start, _, end in found)
    out, nth = [], 0
    for mark in _MARK.finditer(text):
        label = _LABEL.search(text, max(0, mark.start() - 33), mark.start())
        if not label:
            continue
        at = mark.end()
        while nth < len(covered) and covered[nth][1] <= at:
            nth += 1
        if at in starts:
            end, kind = starts[at]
            out.append((label[0].lower(), at, end, kind))
        elif (value := _VALUE.match(text, at)) and not (nth < len(covered) and covered[nth][0] < value.end()):
            out.append((label[0].lower(), at, value.end(), None))
    return out


def trusted_labels(docs: DataFrame, text: str = "text", rounds: int = 3, confidence: float = 0.5, support: int = 3) -> DataFrame:
    """(label, kind, score) of the labels that announce one kind of personal data.

    A label's score for a kind is the mean confidence of the distinct values
    behind it, with one doubtful value added; a value's confidence is 1 if it is
    a seed, else the chance that at least one of its labels is right.  Scores
    and confidences are computed in ``rounds`` turns.  A trusted label reaches
    ``confidence`` and has at least ``support`` distinct seeds.
    """

    def edges(column):
        made = []
        for t in column(text):
            t = t.as_py() or ""
            made.append([{"label": w, "value": t[a:b], "seed": k} for w, a, b, k in labelled_values(t, fixed_forms(t))])
        return (made,)

    seen = extended(docs.select(F.col(text).cast("string").alias(text)), edges, "edges array<struct<label:string,value:string,seed:int>>")
    pairs = written(
        seen.select(F.explode("edges").alias("e")).groupBy("e.label", F.xxhash64("e.value").alias("value")).agg(F.max("e.seed").alias("seed")),
        "labels",
    )
    totals = pairs.groupBy("label").agg(F.count("*").alias("n"))
    seeds = pairs.where("seed is not null").groupBy("label", F.col("seed").alias("kind")).agg(F.count("*").alias("seeds"))
    labels = seeds.join(totals, "label").select("label", "kind", "seeds", "n", (F.col("seeds") / (F.col("n") + 1)).alias("score"))
    for _ in range(rounds - 1):
        # A value that no form covers gains confidence from its other labels.
        values = pairs.where("seed is null").join(labels, "label").groupBy("value", "kind").agg(
            (1 - F.exp(F.sum(F.log1p(-F.col("score"))))).alias("sure")
        )
        gained = pairs.where("seed is null").join(values, "value").groupBy("label", "kind").agg(F.sum("sure").alias("gained"))
        labels = written(
            labels.drop("score").join(gained, ["label", "kind"], "left").select(
                "label", "kind", "seeds", "n", ((F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / (F.col("n") + 1)).alias("score")
            ),
            "labels",
        )
    return labels.where((F.col("score") >= confidence) & (F.col("seeds") >= support)).select("label", "kind", "score")


def _label_blocks(labels: DataFrame, size: int):
    block: dict[str, int] = {}
    # The best kind of a label comes last and stays.
    for r in labels.orderBy("label", "score", F.desc("kind")).toLocalIterator():
        if len(block) >= size and r.label not in block:
            yield block
            block = {}
        block[r.label] = r.kind
    yield block


def find_personal_data(docs: DataFrame, labels: DataFrame | None = None, text: str = "text", per_pass: int = LABELS_PER_PASS) -> DataFrame:
    """Every document in ``row`` with its ``spans``: (start, kind's place in KINDS, end, learned), in order.

    ``labels`` are the trusted labels, learned from the same documents if not
    given.  A learned span holds a digit or an @ and never overlaps data in a
    fixed form.  Positions count characters, the end is exclusive.  Null and
    empty texts have no spans; repeated rows are treated alike.
    """
    labels = trusted_labels(docs, text) if labels is None else labels
    span = "array<struct<start:int,kind:int,end:int,learned:boolean>>"
    out = docs.select(F.struct("*").alias("row"), F.expr(f"cast(array() as {span})").alias("spans"))
    for nth, block in enumerate(_label_blocks(labels, per_pass)):

        def mark(column, block=block, nth=nth):
            made = []
            for t in pc.struct_field(column("row"), text):
                t = t.as_py() or ""
                base = fixed_forms(t)
                behind = labelled_values(t, base) if block else []
                new = [(a, block[w], b) for w, a, b, kind in behind if kind is None and w in block and _IDENTIFIER.search(t, a, b)]
                spans = [(*s, False) for s in base if not nth] + [(*s, True) for s in new]
                made.append([{"start": a, "kind": k, "end": b, "learned": learned} for a, k, b, learned in spans])
            return (made,)

        more = extended(out, mark, f"more {span}")
        out = more.select("row.row", F.array_sort(F.concat("row.spans", "more")).alias("spans"))
    return out


def redact(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents with each piece of personal data replaced by its kind in angle brackets; other columns stay."""

    def replace(column):
        made = []
        for t, spans in zip(pc.struct_field(column("row"), text), column("spans")):
            t, at, parts = t.as_py(), 0, []
            for s in spans.as_py():
                if s["start"] >= at:
                    parts += [t[at : s["start"]], f"<{KINDS[s['kind']].upper()}>"]
                at = max(at, s["end"])
            made.append(t if t is None else "".join(parts) + t[at:])
        return (made,)

    clean = extended(find_personal_data(docs, text=text, **options), replace, "clean string")
    return clean.select(*[F.col("clean").alias(c) if c == text else F.col(f"row.row.`{c}`").alias(c) for c in docs.columns])


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, digest and places of the personal data in every document.

    The counts and the digest cover data in a fixed form; ``spans`` and
    ``n_learned`` add what the learned labels found.
    """
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "text")
    names = "array('" + "','".join(KINDS) + "')"
    listed = lambda spans: f"concat_ws(',', transform({spans}, s -> concat_ws(':', {names}[s.kind], s.start, s.end)))"
    count = lambda kind: F.expr(f"cast(size(filter(spans, s -> not s.learned and s.kind = {kind})) as bigint)")
    return find_personal_data(docs).select(
        "row.doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.sha2(F.expr(listed("filter(spans, s -> not s.learned)")), 256).alias("base_sha256"), F.expr(listed("spans")).alias("spans"),
        F.expr("cast(size(filter(spans, s -> s.learned)) as bigint)").alias("n_learned"),
    )
