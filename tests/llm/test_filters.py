"""Url rules, decontamination, languages, quality and personal data."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fxlake.llm import language, personal_data, quality
from fxlake.llm.decontaminate import contamination, decontaminate
from fxlake.llm.personal_data import find_personal_data
from fxlake.llm.textarrays import SPACED, words
from fxlake.llm.url_filter import Rule, judge_urls


def test_longest_given_rule_wins_and_mined_rules_judge_the_rest(spark):
    rules = [Rule("com/", "allow"), Rule("shop.com/sale/", "block")]
    urls = ["http://a.com/x", "https://WWW.Shop.com/sale/1?q=1", "http://shop.com/sale", "http://b.org/sale/9",
            "http://b.org/other", "no scheme", None, "http://c.com", "x://notcom/"]
    urls += [f"http://shop.com/sale/{i}" for i in range(40)]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {r.id: r for r in judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("www.shop.com", "/sale/1", "shop.com/sale/", "block")
    assert got[2].rule == "com/" and got[7].rule is None and got[8].rule is None
    assert got[3].rule is None and got[3].verdict == "block"  # "sale" goes with blocked urls
    assert got[4].verdict == "allow"
    assert (got[5].host, got[5].path, got[6].host) == ("", "", "")


def test_benchmark_windows_are_found_and_removed(spark):
    item = "Q7: which of these ten words are in the item text"
    docs = spark.createDataFrame(
        [(1, f"before, {item.upper()}! after"), (2, "which of these ten words are in another text"), (3, None), (4, ""),
         (5, "short item"), (6, "A SHORT-item here"), (6, "A SHORT-item here")], "doc_id long, text string")
    bench = spark.createDataFrame([(10, item), (2, "short item"), (3, ""), (None, None)], "item_id long, text string")
    got = {r.id: (r.n_words, r.n_hit, r["items"]) for r in contamination(docs, bench).collect()}
    assert got == {1: (13, 11, ["10"]), 2: (9, 0, []), 3: (0, 0, []), 4: (0, 0, []), 5: (2, 2, ["2"]), 6: (4, 2, ["2"])}
    assert sorted(r.doc_id for r in decontaminate(docs, bench).collect()) == [2, 3, 4, 6, 6]  # 5 is a short item as a whole
    cut = {r.doc_id: r.text for r in decontaminate(docs, bench, remove="spans").collect()}
    assert cut[1] == "before, ! after" and cut[5] == "" and cut[6] == "A SHORT-item here" and cut[3] is None


LANGUAGES = {"aa": "kalo mira tesu", "bb": "schwunz grop pfelt", "cc": "oiseau quelle mieux"}


def _prose(lang: str, rng: random.Random, n: int) -> str:
    words = LANGUAGES[lang].split()
    return " ".join(rng.choice(words)[:rng.randrange(3, 8)] + rng.choice(words)[:3] for _ in range(n))


def test_languages_are_learned_and_letterless_texts_rejected(spark):
    rng = random.Random(0)
    rows = [(i, lang, _prose(lang, rng, rng.choice([8, 60, 900]))) for i, lang in enumerate(sorted(LANGUAGES) * 40)]
    known = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.fit(known.where("doc_id < 60"))
    odd = spark.createDataFrame([(900, None, None), (901, "aa", ""), (902, "aa", "12 - 34!"), (903, None, rows[0][2])], known.schema)
    got = {r.id: r for r in language.identify(known.union(odd), model).collect()}
    held = [i for i, lang, _ in rows if i >= 60 and got[i].lang_pred == lang]
    assert len(held) >= 57 and all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    kept = {r.doc_id: r.lang for r in language.keep_identified(odd, model).collect()}
    assert kept == {903: "aa"}
    assert language.fit(known.where("false")) is None
    assert {r.lang_pred for r in language.identify(known, None).collect()} == {"und"}


def test_quality_is_learned_from_labels(spark):
    rng = random.Random(1)
    rows = []
    for i in range(240):
        text = _prose("aa", rng, rng.choice([20, 300]))
        rows.append((i, text if i % 2 else text.replace(" ", "## ")))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = docs.where("doc_id < 160").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    got = {r.id: r.score for r in quality.score_quality(docs, quality.fit(docs, labels)).collect()}
    assert sum((got[i] >= 0.5) == bool(i % 2) for i in range(160, 240)) >= 76
    assert 0 <= got[900] <= 1 and got[900] == got[901]
    assert quality.fit(docs, labels.where("quality = 1")) is None


def test_personal_data_is_located(spark):
    # Addresses, numbers and keys made up for the test.
    texts = ["Schrieb an ä.b@x-1.example.org, dann", "at 10.0.0.255 not 10.0.0.256", "card 4111 1111 1111 1111 or 4111111111111112",
             "ring +44 (20) 7946-0958 now", 'the token = "8f14e45fceea167a5a36dedd4bea2543ab01" leaked', "", None, "a" * 100_000 + "@"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: [(s.kind, texts[r.id][s.start:s.end]) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert got == {0: [("email", ".b@x-1.example.org")], 1: [("ip", "10.0.0.255")], 2: [("card", "4111 1111 1111 1111")],
                   3: [("phone", "+44 (20) 7946-0958")], 4: [("key", "8f14e45fceea167a5a36dedd4bea2543ab01")], 5: [], 6: [], 7: []}


def test_unknown_removal_is_refused(spark):
    with pytest.raises(ValueError):
        decontaminate(spark.range(1).selectExpr("id AS doc_id", "'' AS text"), spark.range(0), remove="nothing")


def test_long_runs_of_digits_and_long_texts(spark):
    """The key is made up for the test."""
    texts = ["7" * 1_000_000, "1." * 200_000, "word " * 300_000 + "key = c4ca4238a0b923820dcc509a6f75849b", "x 1.2.3.4.5.6.7.8 y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: (r.base, r.spans) for r in personal_data.find_personal_data(docs).collect()}
    assert got[0][0] == [] and len(got[1][0]) == 50_000
    assert [tuple(s) for s in got[3][0]] == [(2, 9, "ip"), (10, 17, "ip")]
    assert [(s.start, s.kind) for s in got[2][1]] == [(1_500_006, "key")]


def test_words_between_certain_ones_decode_like_whole_texts():
    field = personal_data.trained_field()
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(["the", "A1b2C3d4E5", "x9", "DE12500105170648489890", "=", "word", "12"], 40)) for _ in range(50)]
    found = words(pa.array(texts), SPACED)
    shapes = personal_data.word_shapes(found)
    got, score = field.decode(shapes, found.row), field.emissions(shapes)
    for row in range(len(texts)):
        at = np.flatnonzero(found.row == row)
        best, came = score[at[0]], []
        for t in at[1:]:
            ways = best[:, None] + field.moves
            came.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + score[t]
        states = [int(best.argmax())]
        for back in reversed(came):
            states.append(int(back[states[-1]]))
        assert got[at].tolist() == states[::-1]
