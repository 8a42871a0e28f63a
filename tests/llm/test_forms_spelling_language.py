"""Rearranged texts, spelling variants and languages against plain versions."""

import hashlib
import random
import re
import zlib
from collections import Counter

from txnrisk.llm import fill_middle, language, spelling

LETTERS = "abcdeé"


def odd_texts(seed):
    """Made-up texts: empty, blank, very long, with marks, and with wide characters."""
    source = random.Random(seed)
    texts = [" ".join("".join(source.choices("abé漢😀", k=source.randint(1, 5))) for _ in range(source.randint(1, 60)))
             for _ in range(60)]
    return [*texts, *texts[:5], None, "", " \n\t ", "x", " x", "x ", "a <P> b", "<S", "x y z", "ab " * 9000, "y" * 30000]


def plain_rearranged(doc_id, text):
    text = text or ""
    units = re.findall("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_rearranged_texts_and_digests(spark):
    rows = [(k, t, "x") for k, t in enumerate(odd_texts(1))] + [(None, "a b c", "x"), (None, "d e", "x"), (3, "f g h", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    expected = Counter((d, *plain_rearranged(d, t)) for d, t, _ in rows)
    assert {e[2] for e in expected} == {"plain", "spm", "psm"}
    assert Counter(tuple(r) for r in fill_middle.rearranged_texts(docs).collect()) == expected
    found = Counter(tuple(r) for r in fill_middle.rearranged_digests(docs).collect())
    assert found == Counter((d, *plain_rearranged(d, t)[:4], sha(plain_rearranged(d, t)[4]), sha(t or ""))
                            for d, t, _ in rows)


def test_small_pieces_give_the_same_text(spark):
    rows = [(k, t) for k, t in enumerate(odd_texts(2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = fill_middle.in_output_order(fill_middle.cut_documents(docs, piece_units=3)).collect()
    texts, ids = {}, {}
    for r in pieces:
        texts[r["row"]] = texts.get(r["row"], b"") + r["piece"]
        ids[r["row"]] = r["doc_id"] if r["place"] == 0 else ids[r["row"]]
    assert {ids[k]: t.decode() for k, t in texts.items()} == {d: plain_rearranged(d, t)[4] for d, t in rows}


def plain_words(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 199 == 0 else run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 6}


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_variants(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(v, key=lambda x: (-counts[x], x)) if v else None for w, v in near.items()}
    form = {w: f if f and counts[f] >= 5 * counts[w] else None for w, f in form.items()}
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return rows


def test_words_equal_a_plain_count(spark, monkeypatch):
    source = random.Random(3)
    texts = [" ".join("".join(source.choices("abÀÿ×Z9-", k=source.randint(5, 12))) for _ in range(200)) for _ in range(60)]
    rows = [(k % 40, t) for k, t in enumerate(texts)] + [(None, texts[0]), (7, None), (8, ""), (9, "漢abcdef" * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["word"]: r["n"] for r in spelling.count_words(docs).collect()} == plain_words(rows)
    found = Counter()
    monkeypatch.setattr(spelling, "SLICE", 16)
    for doc_id, text in rows:
        spelling.count_text(found, text or "", doc_id, 6, 199)
    assert {w.decode("latin-1"): n for w, n in found.items() if n and len(w) >= 6} == plain_words(rows)


def test_variants_equal_all_pairs(spark, monkeypatch):
    source = random.Random(4)
    words = {"".join(source.choices(LETTERS, k=source.randint(6, 9))) for _ in range(150)}
    for word in list(words):
        at = source.randrange(len(word))
        words |= {word[:at] + source.choice(LETTERS) + word[at + source.randint(0, 1):], "aaaaaa" + source.choice(LETTERS)}
    words |= {"abcabc" + a + b for a in LETTERS for b in LETTERS} | {"q" * 300, "q" * 301}
    counts = {w: source.choice([5, 6, 30, 30, 200, 5000]) for w in words if len(w) >= 6}
    counts |= {"zzzzzz": 5000, "zzzzzy": 200, "zzzzyy": 30}  # a chain of forms
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = plain_variants(counts)
    assert max(r[4] for r in expected) > 5 and any(r[1] and r[2] != r[1] for r in expected)

    def found():
        return {tuple(r) for r in spelling.spelling_variants(table)
                .select("word", "form", "root", "n", "n_near", "form_n").collect()}

    assert found() == expected
    monkeypatch.setattr(spelling, "BLOCK", 8)
    monkeypatch.setattr(spelling, "TILE", 4)
    assert found() == expected


def test_languages_of_held_out_texts(spark):
    source = random.Random(5)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["ste", "lo", "ün"], "cc": ["ват", "ми", "ло"]}

    def text(lang):
        return " ".join("".join(source.choices(sounds[lang], k=3)) for _ in range(40))

    rows = [(k, text(lang), lang) for k, lang in enumerate(sorted(sounds) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language.train_languages(docs, docs.where("doc_id % 5 <> 0").select("doc_id", "lang"))
    odd = spark.createDataFrame([(900, None, "aa"), (901, "12 34!", "aa"), (None, "", None), (902, "a", None)], docs.schema)
    found = {r["doc_id"]: r for r in language.predict_languages(docs.union(odd), filters).collect()}
    assert len(found) == len(rows) + 4
    assert all(found[k]["lang_pred"] == lang and 0 <= found[k]["score"] <= 1 for k, _, lang in rows if k % 5 == 0)
    assert [found[k]["lang_pred"] for k in (900, 901, None)] == ["und"] * 3
    assert found[902]["lang_pred"] in sounds


def test_filters_name_every_language_of_an_n_gram():
    source = random.Random(6)
    own = {lang: [source.getrandbits(63) for _ in range(20000)] for lang in "abc"}
    own["b"][:500] = own["a"][:500]
    filters = language.build_filters(list("abc"), ((lang, v) for lang, values in own.items() for v in values))
    import numpy as np
    held = np.full(500, ~np.uint64(0))
    for slots in language.probes(np.array(own["a"][:500], np.uint64)):
        held &= filters.slots[slots]
    assert (held & np.uint64(3) == 3).all()
    other = np.array([source.getrandbits(63) for _ in range(200000)], np.uint64)
    held = np.full(len(other), ~np.uint64(0))
    for slots in language.probes(other):
        held &= filters.slots[slots]
    assert abs(float((held & np.uint64(1)).mean()) - filters.chance[0]) < 1e-3


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert fill_middle.rearranged_digests(none).count() == 0
    assert spelling.spelling_variants(spelling.count_words(none)).count() == 0
    filters = language.train_languages(none, none.select("doc_id", "lang"))
    assert language.predict_languages(none, filters).count() == 0
    some = spark.createDataFrame([(1, "abc def", "aa")], none.schema)
    assert [r["lang_pred"] for r in language.predict_languages(some, filters).collect()] == ["und"]
