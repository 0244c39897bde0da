"""Registered corpus jobs, column by column, against a plain reading of tables with nulls and repeated rows."""

from __future__ import annotations

import hashlib
import os
import re
import string
import zlib
from collections import Counter, defaultdict

import pytest

from fxlake.llm import queries

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return queries.table(spark, folder, "documents").select("doc_id", "text", "source").collect()


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _same(found, columns: list[str], expected: list[tuple]) -> None:
    got = Counter(tuple(r) for r in found.select(*columns).collect())
    want = Counter(expected)
    assert got == want, (list((got - want))[:3], list((want - got))[:3])


def test_url_verdicts(spark, folder):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}

    def judged(page_id, url):
        host, path = re.match(r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2], re.S).groups()
        host = host.translate(LOWER)
        fits = [r for r in rules if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        return page_id, host, path, rule, rules.get(rule)

    pages = queries.table(spark, folder, "pages").select("page_id", "url").collect()
    found = queries.url_verdicts(spark, folder).collect()
    assert {r.verdict for r in found} <= {"allow", "block"}
    assert Counter((r.page_id, r.host, r.path, r.rule, r.rule and r.verdict) for r in found) == Counter(judged(*r) for r in pages)


def test_exact_copies(spark, folder, documents):
    groups = defaultdict(list)
    for r in documents:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append((-len(r.text or ""), r.doc_id))
    expected = [(doc, min(rows)[1], len(rows), doc == min(rows)[1], _sha(text)) for text, rows in groups.items() for _, doc in rows]
    _same(queries.exact_copies(spark, folder), ["doc_id", "keep_id", "group_size", "kept", "text_sha256"], expected)


def test_benchmark_contamination(spark, folder, documents):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = defaultdict(set)
    for item, text in queries.table(spark, folder, "benchmark").select("item_id", "text").collect():
        found = words(text)
        size = min(10, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            windows[tuple(found[i:i + size])].add(str(item))
    expected = []
    for r in documents:
        found, hit, items = words(r.text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if names := windows.get(tuple(found[i:i + size])):
                    hit |= set(range(i, i + size))
                    items |= names
        expected.append((r.doc_id, len(found), len(hit), len(items), _sha(",".join(sorted(items))), bool(hit)))
    _same(queries.benchmark_contamination(spark, folder),
          ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"], expected)


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data(spark, folder, documents):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text, digits: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda text, digits: all(int(p) <= 255 for p in text.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda text, digits: 14 <= len(digits) <= 19 and _passes_luhn(digits)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text, digits: 10 <= len(digits) <= 15),
    }
    expected = []
    for r in documents:
        spans = [(m.start(), order, kind, m.end()) for order, (kind, (pattern, valid)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, r.text or "") if valid(m[0], re.sub("[^0-9]", "", m[0]))]
        count = Counter(s[2] for s in spans)
        expected.append((r.doc_id, *[count[kind] for kind in kinds], _sha(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans)))))
    _same(queries.personal_data_spans(spark, folder), ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"], expected)


def test_source_mixture(spark, folder, documents):
    size = Counter()
    for r in documents:
        size[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(size, key=lambda s: (s is None, s or "")))}
    target, free, left = {}, set(size), 1.5 * sum(size.values())
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share > 2 * size[s]}
        target |= {s: 2.0 * size[s] for s in full} or {s: weight[s] * share for s in free}
        left -= sum(2 * size[s] for s in full)
        free = free - full if full else set()
    source, taken, largest = {r.doc_id: r.source for r in documents}, Counter(), Counter()
    found = queries.source_mixture(spark, folder).collect()
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in documents)
    for r in found:
        name = source[r.doc_id]
        assert r.taken <= 2 * r.size and r.source_size == size[name] and r.target == pytest.approx(target[name])
        taken[name] += r.taken
        largest[name] = max(largest[name], r.size)
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + largest[s] for s in size)


def test_document_shards(spark, folder, documents):
    found = queries.document_shards(spark, folder).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (r.doc_id, len((r.text or "").encode()) + 1, None if r.text is None else zlib.crc32(r.text.encode())) for r in documents)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_near_copy_groups(spark, folder, documents):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        return frozenset(tuple(found[i:i + 3]) for i in range(max(1, len(found) - 2))) if found else frozenset()

    sets = {r.doc_id: shingles(r.text) for r in documents}
    component, holders = {doc: doc for doc in sets}, defaultdict(list)
    for doc in sorted(sets):
        shared = Counter(other for shingle in sets[doc] for other in holders[shingle])
        for other, n in shared.items():
            if 100 * n >= 90 * (len(sets[doc]) + len(sets[other]) - n) and component[doc] != component[other]:
                least, gone = sorted((component[doc], component[other]))
                component = {d: least if c == gone else c for d, c in component.items()}
        for shingle in sets[doc]:
            holders[shingle].append(doc)
    expected = [(r.doc_id, len(sets[r.doc_id]), component[r.doc_id]) for r in documents]
    _same(queries.near_copy_groups(spark, folder), ["doc_id", "n_shingles", "component_id"], expected)


def _fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def test_quality_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = queries.document_quality(spark, folder).collect()
    assert all(r.held_out == (_fold(r.doc_id, 5) == 0) and r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for r in found)
    label = dict(queries.table(spark, folder, "labels").where("quality IS NOT NULL").select("doc_id", "quality").collect())
    good, bad = ([r.score for r in found if r.held_out and label.get(r.doc_id) == q] for q in (1, 0))
    assert good and bad
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) >= 0.95 * len(good) * len(bad)


def test_language_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = {r.doc_id: r for r in queries.table(spark, folder, "documents").select("doc_id", "text", "lang").collect()}
    found = queries.document_languages(spark, folder).collect()
    assert len(found) == len(rows) and all(r.held_out == (_fold(r.doc_id, 4) == 2) and 0 <= r.score <= 1 for r in found)
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, rows[r.doc_id].text or ""))) for r in found)
    judged = [r.lang_pred == rows[r.doc_id].lang for r in found if r.held_out and rows[r.doc_id].lang and r.lang_pred != "und"]
    assert sum(judged) >= 0.95 * len(judged) > 0
