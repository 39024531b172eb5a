"""Filter audit, fingerprint links and collocations against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tradelake.llm import filter_audit, phrase_mining, simhash_links

DOCS = "doc_id long, text string, lang string, mask string, n long"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(seed, n=150):
    """Documents with copies, edited copies, nulls, odd spaces and repeated phrases."""
    rng = random.Random(seed)
    words = ["the", "new", "york", "Straße", "a", "A", "#1", "x\x1fy", "中文", "Big", "Data", "é", "ok", "\x85", " "]
    texts = [None, "", " \n\t", "one", "ONE two", "a" * 3000, "NEW YORK new york, new york. the new york"]
    for _ in range(n):
        length = rng.choice([3, 20, 130, 260])
        texts.append("".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\n", ", ", "\x0b"]) for _ in range(length)))
    texts += rng.choices(texts, k=n // 2)
    for text in rng.choices([t for t in texts if t], k=n // 3):
        at = rng.randrange(len(text))
        texts.append(text[:at] + "word " + text[at:])
    rng.shuffle(texts)
    return [(3 * i - 100, t, rng.choice(["en", "de", "", None]), "clash", 7) for i, t in enumerate(texts)]


def test_audit_equals_a_walk_through_every_order(spark):
    docs = made_up(1)
    labels = [(doc[0], i % 2, i % 3 == 0 and 1 or 0) for i, doc in enumerate(docs) if i % 4]
    first, marks = {}, {i: (q, t) for i, q, t in labels}
    for i, text, *_ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", i)
    failed = defaultdict(list)
    for i, text, lang, *_ in docs:
        text = text or ""
        words = WORDS.findall(text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < i,
        }
        failed[lang or ""].append((i, {f for f in fails if fails[f]}))
    want, shapley = {}, Counter()
    for part, rows in failed.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [i for i, fails in left if f in fails]
                left, before = [r for r in left if f not in r[1]], left
                shapley[part, f] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in fails for _, fails in rows) - sum(f in fails for _, fails in before),
                    sum(fails == {f} for _, fails in rows),
                    sum(marks.get(i, (0, 0))[0] for i in gone), sum(marks.get(i, (0, 0))[1] for i in gone),
                )
    frame = spark.createDataFrame(docs, DOCS).repartition(5)
    audit = filter_audit.audit_orders(filter_audit.failure_counts(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")))
    got = {tuple(r[:3]): tuple(r[3:]) for r in audit.collect()}
    assert got == {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in want.items()}


def test_words_with_equal_hashes_are_told_apart(monkeypatch):
    data = np.frombuffer(b"ab cd ab ef" + b"ab", np.uint8)
    monkeypatch.setattr(filter_audit.TextArrays, "word_hashes", lambda a: np.zeros(len(a.word_starts), np.uint64))
    monkeypatch.setattr(filter_audit, "mix", lambda h: h * np.uint64(0))
    assert filter_audit.count(data, np.array([0, 11, 13]))[:2].tolist() == [[4, 1], [3, 1]]


def test_any_three_bits_escape_some_mask():
    masks = simhash_links.covering_masks()
    assert len(masks) == 15
    assert all(any(not m & (1 << a | 1 << b | 1 << c) for m in masks) for a in range(64) for b in range(a, 64) for c in range(b, 64))


def plain_fingerprint(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, radius=3):
    """The smallest member that each value reaches by steps of at most `radius` bits."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= radius and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_components_equal_a_comparison_of_all_pairs(spark):
    docs = made_up(2, 100)
    prints = {i: plain_fingerprint(text) for i, text, *_ in docs}
    root = plain_components(sorted(set(prints.values())))
    least = {}
    for i, value in prints.items():
        least[root[value]] = min(i, least.get(root[value], i))
    assert len(least) < len(set(prints.values())) < len(docs)
    found = simhash_links.fingerprint_components(spark.createDataFrame(docs, DOCS).repartition(7)).collect()
    assert sorted(map(tuple, found)) == [(i, f"{v:016x}", least[root[v]]) for i, v in sorted(prints.items())]


def test_large_groups_are_split_without_losing_links(spark):
    rng = random.Random(3)
    values = {0}
    while len(values) < 400:  # steps of one to four bits around few centres
        start = rng.choice(list(values))
        values.add(start ^ sum(1 << b for b in rng.sample(range(0, 64, 3), rng.randint(1, 4))))
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    frame = spark.createDataFrame([(signed(v),) for v in values], "value long")
    links = {(r.a % 2**64, r.b % 2**64) for r in simhash_links.near_links(frame, largest=40).collect()}
    want = plain_components(sorted(values))
    parent = {v: v for v in values}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        parent[top(a)] = top(b)
    assert {frozenset(v for v in values if top(v) == t) for t in map(top, values)} == {
        frozenset(v for v in values if want[v] == r) for r in want.values()
    }


def plain_collocations(docs, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        rows = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 100 * a and inside(p, q) for q, b in candidates.items()):
                continue
            cuts = [(1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize("held", [600_000, 50])
def test_collocations_equal_counting_everything(spark, held):
    docs = made_up(4, 60)
    found = phrase_mining.collocations(spark.createDataFrame(docs, DOCS).repartition(3), least=8, top=300, held=held)
    want = sorted(plain_collocations(docs, 8, 300))
    assert len(want) > 300 and sorted(map(tuple, found.collect())) == want


def test_spilled_subtrees_add_up():
    rng = random.Random(5)
    trie, want, got = phrase_mining.PhraseTrie(burst=10), Counter(), Counter()
    for _ in range(300):
        ids = tuple(rng.choices(range(1, 5), k=12))
        want.update((ids[i : i + k], "en") for k in (3, 4, 5) for i in range(13 - k))
        trie.add("en", ids)
        if trie.size > 100:
            for lang, run in trie.spill(50):
                assert run == sorted(run)
                got.update({(p, lang): n for p, n in run})
    for lang, run in trie.spill():
        got.update({(p, lang): n for p, n in run})
    assert got == want and not trie.boxes and not trie.size


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.failure_counts(docs, labels)).count() == 0
    assert simhash_links.fingerprint_components(docs).count() == 0
    assert phrase_mining.collocations(docs).count() == 0


def test_rare_pairs_leave_a_task_as_numbers():
    words = [f"a-rather-long-word-{i}" for i in range(1000)]
    texts = pa.record_batch([["en"], [" ".join(words).encode()]], ["lang", "text"])
    every = SimpleNamespace(value=b"\xff" * (phrase_mining.MAP_BITS // 8))
    (made,) = phrase_mining._count_pairs(10_000, every, iter([texts]))
    assert sum(made["n"].to_pylist()) == made.num_rows == 999
    assert made.nbytes <= 16 * made.num_rows
