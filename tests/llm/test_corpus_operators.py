"""The corpus operators against plain versions of the same rules, over small and odd rows.

All texts, addresses, numbers and pages here are made up for the tests.
"""

from __future__ import annotations

import html
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revplan.llm import (
    decontaminate, language_id, packing, page_text, personal_data, quality, shingle_join, vector_duplicates,
)

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (903, "one"), (None, "no id here"), (904, "é ß 中文 🙂" * 4000)]


def words(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Random texts with exact copies, near copies, shared passages and odd rows."""
    rng = random.Random(7)
    texts = [words(rng, rng.randrange(3, 300), 5000) for _ in range(60)]
    shared = words(rng, 70, 5000)
    near = texts[0].split()
    texts += [texts[1], texts[1], texts[2] + " end", f"{texts[3]} {shared}", f"{shared} {texts[4]}", "ab " * 200]
    texts += [" ".join("x" if i == k * 40 else w for i, w in enumerate(near)) for k in range(4)]
    return list(enumerate(texts)) + ODD


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The extra columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "en", 1) for i, t in rows], "doc_id long, text string, row string, matches int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def split(text, pattern="[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_passages_of_benchmark_items(spark, docs, rows, empty):
    items = [(1, " ".join(rows[5][1].split()[:15])), (2, "one"), (3, None), (4, "..."), (5, " ".join(rows[6][1].split()[-11:]).upper())]
    table = spark.createDataFrame(items, "item_id long, text string")
    pattern = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = []
    for doc, text in rows:
        own, hit, found = split(text, pattern), set(), set()
        for item, passage in items:
            w = split(passage, pattern)
            n = min(10, len(w))
            for p in range(len(w) - n + 1 if n else 0):
                for at in range(len(own) - n + 1):
                    if own[at : at + n] == w[p : p + n]:
                        hit |= set(range(at, at + n))
                        found.add(item)
        expected.append((str(doc), len(own), len(hit), sorted(found)))
    for block in (1 << 24, 1):  # all items at once, and one at a time
        out = decontaminate.find_passages(docs, table, block_bytes=block).withColumn("hit", F.expr(decontaminate.N_HIT)).collect()
        assert sorted((str(r.row.doc_id), r.n_words, r.hit, sorted({m.item_id for m in r.matches})) for r in out) == sorted(expected)
    clean = decontaminate.remove_contaminated(docs, table)
    assert clean.columns == docs.columns and clean.count() == sum(not e[2] for e in expected)
    assert decontaminate.remove_contaminated(docs, table.limit(0)).count() == len(rows)
    assert decontaminate.find_passages(empty, table).count() == 0


def test_languages_of_held_out_texts(spark, docs, empty):
    rng = random.Random(1)
    letters = {"aa": "abcdefg", "bb": "éfghijk"}
    word = lambda lang: "".join(rng.choice(letters[lang]) for _ in range(rng.randrange(1, 7)))
    data = [(i, " ".join(word(lang) for _ in range(30)), lang) for i in range(60) for lang in letters]
    table = spark.createDataFrame(data, "doc_id long, text string, lang string")
    names, profiles = language_id.learn_profiles(table.where("doc_id < 30"))
    found = language_id.identify(table.where("doc_id >= 30"), names, profiles).collect()
    assert np.mean([r.row.lang == r.lang_pred for r in found]) > 0.95
    odd = {r.row.doc_id: r for r in language_id.identify(docs, names, profiles).where("row.doc_id >= 900").collect()}
    assert [odd[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and odd[903].score >= 0
    none = language_id.learn_profiles(table.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, *none).collect()} == {"und"}
    assert language_id.identify(empty, names, profiles).count() == 0


def test_fixed_forms_equal_plain_patterns():
    forms = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    ]

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        checks = (
            lambda: True, lambda: all(int(p) <= 255 for p in text.split(".")),
            lambda: 14 <= len(digits) <= 19 and personal_data.luhn(digits), lambda: 10 <= len(digits) <= 15,
        )
        return checks[kind]()

    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")
    rng = random.Random(2)
    parts = ["a", "1", "2", "55", ".", "@", "-", "+", " ", "(", ")", "é", "255", ".1", "@b.c", "%", "4111111111111111"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(22)))
        expected = sorted((m.start(), k, m.end()) for k, f in enumerate(forms) for m in re.finditer(f, text) if valid(k, m[0]))
        assert personal_data.fixed_forms(text) == expected, text


def test_labels_learned_from_seeds(spark, docs, empty):
    data = [(i, f"Phone: +1 (743) 555-{1000 + i} ok", 1) for i in range(9)] + [(50, "phone: 555-0199-77, phone: none, room: 12345", 1)]
    table = spark.createDataFrame(data, "doc_id long, text string, spans int")
    assert [(r.label, r.kind) for r in personal_data.trusted_labels(table).collect()] == [("phone", 3)]
    clean = personal_data.redact(table)
    assert clean.columns == table.columns
    assert clean.where("doc_id = 50").first().text == "phone: <PHONE>, phone: none, room: 12345"
    assert personal_data.redact(docs).count() == docs.count() and personal_data.redact(empty).count() == 0


def test_packing_is_gapless_and_exact(docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    found = packing.pack(packing.tokenized_pieces(docs, path)).toPandas()
    expected = []
    for doc, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(str(doc), a, len(ids[a : a + 2048]), zlib.crc32(ids[a : a + 2048].tobytes())) for a in range(0, len(ids), 2048)]
    ids = [None if i != i else int(i) for i in found.doc_id]
    assert sorted(zip(map(str, ids), found.start, found.length, found.ids_crc32)) == sorted(expected)
    for _, s in found.sort_values("offset").groupby("sequence_id"):
        assert (s.offset == s.length.cumsum() - s.length).all() and s.length.sum() <= 2048
    assert found.sequence_id.nunique() == -(-found.length.sum() // 2048)
    assert packing.pack(packing.tokenized_pieces(empty, path)).count() == 0


def _components(links):
    root: dict = {}

    def find(x):
        while root.get(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return find


def test_similar_documents_equal_all_pairs(docs, rows, empty):
    sets = []
    for _, text in rows:
        w = split(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    known = [i for i, (doc, _) in enumerate(rows) if doc is not None and sets[i]]
    find = _components(
        (rows[a][0], rows[b][0]) for a in known for b in known if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    )
    expected = sorted((doc, len(s), find(doc)) for (doc, _), s in zip(rows, sets) if doc is not None)
    got = shingle_join.similar_documents(docs, block=4).where("doc_id is not null").collect()
    assert sorted(map(tuple, got)) == expected
    kept = shingle_join.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted({d for d, _, c in expected if d == c})
    assert shingle_join.similar_documents(empty).count() == 0


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    data = [(i, (base[i % 40] + rng.normal(scale=0.08 * (i // 40), size=16)).tolist(), i % 2) for i in range(200)]
    data += [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, data[0][1], None), (304, data[0][1], 0), (305, [1.0], 0)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    found = {r.row.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.near_duplicates(table, block=16).collect()}
    good = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in data if i < 300 or i == 304]
    links = [(a, b) for a, x, p in good for b, y, q in good if a != b and p == q and x @ y >= 0.93]
    find, count = _components(links), defaultdict(int)
    for a, _ in links:
        count[a] += 1
    assert found == {i: (count[i], find(i)) for i, _, _ in data}
    assert vector_duplicates.near_duplicates(table.limit(0)).count() == 0


def test_lattice_cells_recall_at_the_threshold():
    rng = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    a = unit(rng.normal(size=(4000, 64)))
    away = rng.normal(size=a.shape)
    away = unit(away - a * (a * away).sum(axis=1, keepdims=True))
    x, y = (vector_duplicates.cells(v) for v in (a, 0.93 * a + np.sqrt(1 - 0.93**2) * away))
    assert (x[:, :, :, None] == y[:, :, None, :]).any(axis=(1, 2, 3)).mean() > 0.99


def passage_classes(found):
    """The documents of each class of passages."""
    return {frozenset(r.doc_id for r in found if r.passage_id == p) for p in {r.passage_id for r in found}}


def pairs_within(classes):
    return {(a, b) for docs in classes for a in docs for b in docs if a > b}


def test_quality_rejects_what_labels_reject(spark, docs, empty):
    rng = random.Random(6)
    data = [(i, words(rng, 80) + (" vile scum" if i % 5 == 0 else ""), 1) for i in range(1500)]
    table = spark.createDataFrame(data, "doc_id long, text string, label int")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(0, 1500, 2)], "doc_id long, quality int, toxic int")
    found = quality.resample(table, labels).select("row.doc_id", "accepted").toPandas()
    bad = found.doc_id % 5 == 0
    assert found.accepted[~bad].mean() > 0.98 and found.accepted[bad].mean() < 0.05
    assert quality.accepted_documents(docs, labels.limit(0)).columns == docs.columns
    assert quality.accepted_documents(docs, labels.limit(0)).count() == docs.count()
    assert quality.accepted_documents(empty, labels).count() == 0


def test_main_text(spark):
    article = "<html><body><nav>Menu</nav><article><h1>T &amp; U</h1><p>One <b>t</b>wo\n three<p>Four</article><footer>f</footer></body></html>"
    plain = lambda own: f"<div>Shared top</div><div>{own}</div><div class='cookie-notice'>ok?</div><div>Shared end</div>"
    data = [(1, "http://a.example/x", article), (2, None, None), (3, "http://b.example/p/1", plain("First")), (4, "http://b.example/p/2", plain("Second"))]
    table = spark.createDataFrame(data, "page_id long, url string, html string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = {r.row.page_id: r.text for r in page_text.main_text(table).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert found == {1: "T & U\n\nOne two three\n\nFour", 2: "", 3: "First", 4: "Second"}
    assert page_text.main_text(table.limit(0)).count() == 0
    assert page_text.page_lines("<p>" + html.escape("a < b") + " &am") == [("a < b &am", 0)]


def test_names_that_describe_a_layout_or_repeat_a_heading_lose_no_text():
    article = "<article><h2 id='search-engines'>Search engines</h2><p>They rank pages.</p><div class='share'>Post it</div></article>"
    expected = ["Search engines", "They rank pages."]
    teasers = "<section class='related'><article>Another story</article></section>"
    comments = "<div id='comments'><article>Nice, thanks for all of this, I learned a lot from it today</article></div>"
    for page in (article, f"<div class='with-sidebar'>{article}<div class='sidebar'>Links</div></div>", f"{article}{teasers}", f"<main>{article}{teasers}</main>"):
        assert [text for text, _ in page_text.page_lines(page + comments)] == expected
    assert page_text.page_lines(f"<div>A page without an article element.</div>{teasers}") == [("A page without an article element.", 0)]


def test_pages_between_copies_are_compared_with_another_page(spark):
    page = lambda i, path, own: (i, f"http://b.example/{path}", f"<div>Shared top</div><div>{own}</div><div>Shared end</div>")
    data = [page(0, "a", "Zero"), *[page(i, f"b?{i}", "Copied") for i in range(1, 5)]]
    table = spark.createDataFrame(data, "page_id long, url string, html string")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert {r.row.page_id: r.text for r in page_text.main_text(table).collect()} == {0: "Zero", **dict.fromkeys(range(1, 5), "Copied")}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
