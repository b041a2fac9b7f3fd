"""Registered settings of the corpus queries: their results over whole tables against direct computations."""

import re
from hashlib import sha256

import duckdb

from tickerframe.llm import queries

WORDS = re.compile("[^\x20\x09-\x0d]+")


def documents(folder):
    return duckdb.sql(f"select doc_id, text from read_parquet('{folder}/documents.parquet')").fetchall()


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_fill_in_middle(spark, sf001):
    got = {r.doc_id: r for r in queries.infilled_documents(spark, sf001).collect()}
    for doc_id, text in documents(sf001):
        text = text or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        h = [int(digest(f"7:{doc_id}")[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        parts = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form = "plain" if not text or re.search("<[PSM]>", text) else "spm" if h[3] % 100 < 50 else "psm"
        output = {"plain": text, "psm": "<P>{0}<S>{2}<M>{1}".format(*parts), "spm": "<S>{2}<P>{0}<M>{1}".format(*parts)}[form]
        sizes = (None, None) if form == "plain" else (len(parts[0]), len(parts[1]))
        assert tuple(got[doc_id]) == (doc_id, len(units), form, *sizes, digest(output), digest(text))


def test_near_copies(spark, sf001):
    sets, group = {}, {}
    for doc_id, text in documents(sf001):
        words = ["".join(c.lower() if c.isascii() else c for c in w) for w in WORDS.findall(text or "")]
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()
        group[doc_id] = doc_id
    holders = {}
    for doc_id, shingles in sets.items():
        for other in {o for s in shingles for o in holders.get(s, ())}:
            both = len(shingles & sets[other])
            if 100 * both >= 80 * (len(shingles) + len(sets[other]) - both) and group[other] != group[doc_id]:
                low, high = sorted((group[other], group[doc_id]))
                group = {k: low if v == high else v for k, v in group.items()}
        for s in shingles:
            holders.setdefault(s, []).append(doc_id)
    got = queries.near_copies(spark, sf001).collect()
    assert sorted(tuple(r) for r in got) == [(d, len(sets[d]), group[d], group[d] == d) for d in sorted(sets)]
