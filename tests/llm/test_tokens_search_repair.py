"""Token ids, ranked search and conversation repair against plain versions of the same rules.

All texts, queries and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from revplan.llm import conversation_repair, packing, ranked_search, token_chunks

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (903, "one"), (None, "no id here"), (904, "é ß 中文 🙂" * 4000)]


@pytest.fixture(scope="module")
def rows():
    """Random texts with exact copies, shared passages, special tokens and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé'É1中") for _ in range(rng.randrange(1, 9)))
    vocabulary = [word() for _ in range(300)]
    some = lambda n: rng.choice([" ", "\n", "  "]).join(rng.choice(vocabulary) for _ in range(n))
    shared = some(400)
    texts = [some(rng.randrange(1, 500)) for _ in range(50)]
    texts += [texts[0], texts[0], f"{texts[1]}{shared}", f"{shared}{texts[2]}", "x" * 5000, "<|endoftext|> tail<|endoftext|>"]
    return list(enumerate(texts)) + ODD


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The extra columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "en", 1) for i, t in rows], "doc_id long, text string, row string, ids int").repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def test_token_ids_equal_encoding_in_one_piece(docs, rows, vocabulary):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(vocabulary)
    expected = {t: whole.encode(t or "", add_special_tokens=False).ids for _, t in rows}
    tokens = token_chunks.encoded(docs, vocabulary)
    found = [(r.row.text, np.frombuffer(r.ids, "<u4").tolist()) for r in tokens.collect()]
    assert len(found) == len(rows) and all(ids == expected[text] for text, ids in found)
    back = token_chunks.decoded(tokens.select("row.text", "ids"), vocabulary).select("row.text", "text").collect()
    assert len(back) == len(rows) and all(b == whole.decode(expected[a], skip_special_tokens=False) for a, b in back)
    assert token_chunks.encoded(docs.limit(0), vocabulary).count() == 0


def test_copied_text_is_cut_at_the_same_places():
    rng = np.random.default_rng(1)
    copied = rng.integers(97, 123, 200_000, np.uint8)
    cuts = []
    for before in (0, 1, 70_001):
        data = np.concatenate([rng.integers(97, 123, before, np.uint8), copied])
        ends = token_chunks.chunk_ends(data, np.array([0, len(data)])) - before
        cuts.append(set(ends[ends > 100].tolist()))
    assert cuts[0] == cuts[1] == cuts[2] and 250 < len(cuts[0]) < 550


def ranking(rows, queries, keep):
    """Score every document for every query."""
    pattern = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    words = lambda t: Counter(pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    docs = [(i, words(t)) for i, t in rows]
    n, total = sum(bool(w) for _, w in docs), sum(sum(w.values()) for _, w in docs)
    holding, out = Counter(t for _, w in docs for t in w), []
    for item, text in queries:
        scored = []
        for i, own in docs:
            damping = 75 + 25 * sum(own.values()) * n // total
            gain = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
            score = sum(k * gain(t) * (10**9 * own[t] // (1000 * own[t] + 12 * damping)) for t, k in words(text).items() if own[t])
            if score > 0:
                scored.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored, key=lambda x: x[:2] + (x[2] or 0,))[:keep], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("bucket", [4096, 3])
def test_ranked_search_equals_scoring_all(spark, docs, rows, monkeypatch, bucket):
    monkeypatch.setattr(ranked_search, "BUCKET", bucket)
    monkeypatch.setattr(ranked_search, "QUERIES", 4)
    queries = [(k, " ".join((rows[k][1]).split()[:9])) for k in range(6)] + [(6, None), (7, "..."), (8, "ONE one id"), (9, "absent")]
    items = spark.createDataFrame(queries, "item_id int, text string")
    for keep in (3, 20):
        found = [tuple(r) for r in ranked_search.best_documents(docs, items, keep=keep).collect()]
        assert sorted(found, key=str) == ranking(rows, queries, keep)
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0


def cheapest(rows):
    """(cost, edits, repaired rows) by trying all edits with at most two inserts."""
    best = None

    def go(i, cost, audit, out):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[0][:1] for r in out)):
            best = min(best or (cost, audit, out), (cost, audit, out), key=lambda b: b[:2])
        if audit.count("I") < 2:
            for role in ("user", "assistant"):
                go(i, cost + 5, audit + "I", [*out, (role, "")])
        if i < len(rows):
            role, text, fault = rows[i]
            go(i + 1, cost + 2, audit + "D", out)
            if fault in (conversation_repair.SOUND, conversation_repair.TRUNCATED):
                more = cost + 5 * (fault == conversation_repair.TRUNCATED)
                go(i + 1, more, audit + "K", [*out, (role, text)])
                for new in ("user", "assistant"):
                    go(i + 1, more + 1, audit + "R", [*out, (new, text)])

    go(0, 0, "", [])
    return best


def faults(rows):
    """Rows with their first fault each."""
    seen, out = set(), []
    for _, role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        out.append((role, text, 1 if not end else 2 if (role, text) in seen else 0 if end in ".!?" else 3))
        seen.add((role, text))
    return out


def test_repairs_are_the_cheapest(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "SPILL_BYTES", 8)  # Every second row is written to disk.
    rng = random.Random(9)
    turns = []
    for conv in [None, *range(60)]:
        for turn in range(rng.randrange(1, 6)):
            turn = rng.choice([turn, turn, turn, turn + 3, None])
            role = rng.choice(["user", "assistant", "system", "user", "assistant", "tool", None])
            turns.append((conv, turn, role, rng.choice(["Yes.", "No!", "and", " \n", None, f"t{turn}?", "é. "]), "x"))
    turns += turns[:9]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, fault string").repartition(4)
    repairs = conversation_repair.plan_repairs(table)
    repaired = defaultdict(list)
    for r in conversation_repair.repaired_turns(table, repairs).orderBy("turn").collect():
        assert r.turn == len(repaired[r.conv_id])
        repaired[r.conv_id].append((r.role, r.text))
    groups = defaultdict(list)
    for conv, turn, role, text, _ in turns:
        groups[conv].append((turn, " " if role is None else role, " " if text is None else text))
    found = {r.conv_id: r for r in repairs.collect()}
    assert found.keys() == groups.keys()
    for conv, own in groups.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2].encode()))
        marked, known = faults(own), [r[0] for r in own if r[0] is not None]
        cost, audit, out = cheapest(marked)
        r = found[conv]
        assert (r.cost, r.audit, repaired[conv]) == (cost, audit, out)
        assert (r.blank, r.duplicate, r.truncated) == tuple(sum(m[2] == k for m in marked) for k in (1, 2, 3))
        assert r.gaps == (max(known) - min(known) + 1 - len(set(known)) if known else 0)
        assert r.illegal == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        lines = "\n".join(f"{role}:{text}" for role, text in out).encode()
        assert r.repaired_sha256 == hashlib.sha256(lines).hexdigest()
    assert conversation_repair.plan_repairs(table.limit(0)).count() == 0


def test_a_long_conversation_goes_through_many_batches(spark):
    n = 30_000
    table = spark.range(n).selectExpr("1 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    r = conversation_repair.plan_repairs(table).first()
    assert (r.cost, r.audit, r.gaps, r.duplicate) == (0, "K" * n, 0, 0)
