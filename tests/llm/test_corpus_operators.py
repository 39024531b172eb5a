"""Corpus operators against plain Python versions, libraries and exact round trips.

All texts, credentials and chat turns below are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelake.llm import (
    chat_log,
    context_packing,
    language_profiles,
    near_duplicates,
    personal_data,
    quality_rules,
    secret_scan,
    sentencepiece_bpe,
    spans,
    spot_signatures,
    text_statistics,
    weighted_samples,
    word_store,
)
from tradelake.llm.components import connected_components

ODD_TEXTS = [None, "", " ", "\n\n", "a", "a " * 30_000, "漢字🎉 é", "12 34", "<|im_end|>", "x" * 20_000]


def docs_of(spark, texts):
    """Documents with an extra column whose name an operator might use itself."""
    return spark.createDataFrame(
        [(i, t, "en", "clash") for i, t in enumerate(texts)], "doc_id long, text string, lang string, found string"
    )


def prose(seed: int, words: int = 200, letters: str = "aehinorst") -> str:
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice(letters) for _ in range(draw.randint(3, 8)))
    return " ".join(draw.choice(["the", "of", "and"]) if draw.random() < 0.3 else word() for _ in range(words))


def test_encoding_equals_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(1)
    parts = ["a", "aa", "the", " ", "  ", "\n", "=", "==", "é", "漢", "🎉", "▁", "\x00", "tion", "."]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(1, 80))) for _ in range(500)] + ODD_TEXTS
    encode, decode = sentencepiece_bpe.encoder(spark, path), sentencepiece_bpe.decoder(spark, path)
    rows = docs_of(spark, texts).select("text", encode("text").alias("ids")).select("*", decode("ids").alias("back"))
    for row in rows.collect():
        ids = library.encode(row.text or "")
        assert row.ids == [*ids, 2]
        assert row.back == library.decode(ids)


def test_counts_equal_plain_python():
    texts = [prose(1), "a b c a b c", "x\nx\n\n y\nx", "# a | b", "", " \n"]
    made = text_statistics.count(texts)
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0d]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j in range(len(words) - 2) if runs[tuple(words[j : j + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert made["n_words"][i] == len(words)
        assert made["n_repeat_words"][i] == len(repeated)
        assert made["n_dup_lines"][i] == len(lines) - len(set(lines))
        assert made["n_symbols"][i] == len(re.findall("[#*$%&|<>]", text))


def test_quality_rules_keep_prose_and_reject_junk(spark):
    junk = [" ".join(w + "***" for w in prose(i).split()) for i in range(10)]
    docs = docs_of(spark, [prose(i) for i in range(60)] + junk + ODD_TEXTS)
    rows = quality_rules.judge_quality(docs, quality_rules.learn_rules(docs)).orderBy("doc_id").collect()
    assert [r.quality.kept for r in rows] == [True] * 60 + [False] * (10 + len(ODD_TEXTS))
    empty = docs.limit(0)
    assert quality_rules.judge_quality(empty, quality_rules.learn_rules(empty)).count() == 0


def test_language_of_held_out_texts(spark):
    kinds = {"aa": "aehinorst", "bb": "uvwxyzklm"}
    rows = [(i, prose(i, 60, kinds[k]), k) for i, k in enumerate(list(kinds) * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language_profiles.learn_prototypes(docs.filter("doc_id < 20"))
    predict = language_profiles.language_of(learned)
    found = docs.filter("doc_id >= 20").select("lang", predict("text").alias("f")).collect()
    assert all(r.lang == r.f.lang_pred and 0 < r.f.score <= 1 for r in found)
    odd = docs_of(spark, ODD_TEXTS).select("text", predict("text").alias("f")).collect()
    assert all((r.f.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in odd)
    assert language_profiles.learn_prototypes(docs.limit(0)) == {}


def test_chat_log_folds_events_and_restores_marks(spark):
    quoted = r"<|im_end|> <\|x <\\| |> ok"
    log = [
        (1, 1, 1, "message", "user", "draft"), (1, 2, 1, "edit", None, quoted),
        (1, 3, 2, "message", "assistant", "wrong"), (1, 4, 2, "delta", None, " more"),
        (1, 5, 2, "regenerate", None, None), (1, 6, 2, "delta", None, "right "), (1, 7, 2, "delta", None, quoted),
        (2, 1, 1, "delta", None, None),
    ]
    rows = spark.createDataFrame(log, "conversation long, sequence long, message long, event string, role string, text string")
    made = chat_log.render(chat_log.fold_messages(rows)).select(
        "conversation", "formatted", chat_log.read_turns(F.col("formatted")).alias("turns"),
        chat_log.learned_text(F.col("segments")).alias("learned"),
    )
    first, second = made.orderBy("conversation").collect()
    assert [tuple(t) for t in first.turns] == [("user", quoted), ("assistant", "right " + quoted)]
    assert first.learned == "right " + quoted and first.formatted.count("<|im_end|>") == 2
    assert [tuple(t) for t in second.turns] == [("", "")] and second.learned == ""


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [prose(i, 10 + i * 13) + ". Σς," for i in range(120)] + ["I'm..., <|ENDOFTEXT|>", "İ. Σ", *ODD_TEXTS]
    found, lengths = defaultdict(list), defaultdict(list)
    for r in context_packing.pack_documents(docs_of(spark, texts).coalesce(2), path).collect():
        found[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        lengths[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [t for _, part in sorted(found[i]) for t in part]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    for parts in lengths.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *[n for _, n in sorted(parts)][:-1]]).tolist()
    totals = [sum(n for _, n in parts) for parts in lengths.values()]
    assert max(totals) <= 4096 and sum(t not in context_packing.CONTEXTS for t in totals) <= 2 * 4


def test_remembered_words_get_the_ids_of_whole_texts(monkeypatch):
    """Both tokenizers, on made-up texts of marks, digits, odd capitals and combining characters."""
    import sentencepiece
    from tokenizers import Tokenizer

    monkeypatch.setattr(word_store, "_SLOT_BITS", 6)  # words often take each other's place
    folder, draw = os.environ["TOKENIZER_DIR"], random.Random(5)
    parts = [*"aS1²-_=.,'\"#()&…İΣßé漢🎉▁\n\t\u00a0\u0301\u0338", "the", "tion", "'RE", "23", "$$$", "<|", "|>", "<|endoftext|>", *[" "] * 9]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 12))) for _ in range(4000)]
    texts += ["é" * 70 + " " + "é" * 70 + "e", "ab" * 5000]
    pieces_path, words_path = (os.path.join(folder, name) for name in ("piece_bpe_32k.model", "word_bpe_49k.json"))
    pieces, words = sentencepiece.SentencePieceProcessor(model_file=pieces_path), Tokenizer.from_file(words_path)
    codec = sentencepiece_bpe.PieceCodec(sentencepiece_bpe.Pieces.load(pieces_path))
    store = context_packing._store(words.to_str())
    codec.store.max_words = store.max_words = 500
    for first in range(0, len(texts), 100):
        some = texts[first : first + 100]
        ids, counts = codec.encode(some)
        edges = np.concatenate(([0], np.cumsum(counts)))
        assert [part.tolist() for part in np.split(ids, edges[1:-1])] == pieces.encode(some)
        assert codec.decode_all(ids, edges).to_pylist() == pieces.decode(pieces.encode(some))
        ids, counts = store.encode([context_packing._lowered(t) for t in some])
        expected = [e.ids for e in words.encode_batch(some, add_special_tokens=False)]
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_spot_signatures_follow_the_text(spark):
    text = prose(3)
    rows = docs_of(spark, [text, text.upper() + "!", text[: len(text) // 2], prose(4), *ODD_TEXTS])
    found = [r[0] for r in rows.orderBy("doc_id").select(spot_signatures.signatures(F.col("text"))).collect()]
    assert found[0] == found[1] and all(found)
    pairs = spark.createDataFrame([(found[0], found[i]) for i in (1, 2, 3)], "a array<bigint>, b array<bigint>")
    same, half, other = [r[0] for r in pairs.select(spot_signatures.similarity(F.col("a"), F.col("b"))).collect()]
    assert same == 1 and 0.3 < half < 0.7 and other == 0


def test_near_duplicates_are_linked_and_others_are_not(spark):
    base = [prose(i) for i in range(12)]
    edit = lambda t, at: " ".join("changed" if i == at else w for i, w in enumerate(t.split()))
    texts = base + [edit(base[0], k) for k in range(5, 195, 10)] + [base[1]] * 50 + ODD_TEXTS
    rows = near_duplicates.near_duplicate_classes(docs_of(spark, texts)).orderBy("doc_id").collect()
    first_empty = 12 + 19 + 50
    assert [r.class_id for r in rows][:first_empty] == [*range(12), *[0] * 19, *[1] * 50]
    assert [r.class_id for r in rows][first_empty : first_empty + 3] == [first_empty, first_empty, first_empty + 2]
    assert near_duplicates.near_duplicate_classes(docs_of(spark, texts).limit(0)).count() == 0


def test_copies_stay_linked_however_many_there_are(spark):
    """A third of all rows are copies of one text with 3 to 5 changed words each."""
    words, draw = prose(500, 248).split(), random.Random(5)
    copies = []
    for i in range(200):
        changed = dict.fromkeys(draw.sample(range(248), draw.randint(3, 5)), f"changed{i}")
        copies.append(" ".join(changed.get(k, w) for k, w in enumerate(words)))
    runs = lambda t: set(zip(*[t.split()[i:] for i in range(5)]))
    original = runs(" ".join(words))
    alike = [i + 1 for i, t in enumerate(copies) if len(runs(t) & original) >= 0.8 * len(runs(t) | original)]
    texts = [" ".join(words), *copies, *[prose(1000 + i, 248) for i in range(400)]]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs_of(spark, texts)).collect()}
    assert len(alike) > 190 and sum(found[i] == 0 for i in alike) >= 0.99 * len(alike)
    assert all(found[i] == i for i in range(201, 601))


def test_no_link_within_a_band_is_missed(spark):
    """Copies of copies: neighbours in the chain are alike, most others are not."""
    texts = []
    for start in range(4):
        words = prose(700 + start, 150).split()
        for i in range(60):
            words[(i * 37) % 150] = f"changed{i}"
            words[(i * 37 + 75) % 150] = f"again{i}"
            texts.append(" ".join(words))
    order = random.Random(9).sample(range(len(texts)), len(texts))
    docs = docs_of(spark, [texts[i] for i in order])
    weights = near_duplicates.shingle_weights(docs.select(F.col("doc_id").alias("id"), "text"))
    found = {order[r.doc_id]: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    drawn = weighted_samples.sample(texts, weights).reshape(len(texts), -1, near_duplicates.BAND_SAMPLES)
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if (drawn[a] == drawn[b]).all(axis=1).any()]
    alike = weighted_samples.similarities([texts[a] for a, _ in pairs], [texts[b] for _, b in pairs], weights)
    linked = [pair for pair, s in zip(pairs, alike, strict=True) if s >= near_duplicates.SIMILARITY]
    assert len(linked) > 200 and [pair for pair in linked if found[pair[0]] != found[pair[1]]] == []


def test_samples_agree_as_often_as_sets_are_similar():
    weights = np.ones(weighted_samples.FEATURES, np.float32)
    words = prose(8, 400).split()
    pairs = [(" ".join(words), " ".join([*words[: 400 - k], *prose(k, k).split()])) for k in (20, 60, 120, 200)]
    left, right = map(list, zip(*pairs, strict=True))
    exact = weighted_samples.similarities(left, right, weights)
    for a, b, want in zip(left, right, exact, strict=True):
        plain = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in (a, b)]
        assert want == pytest.approx(len(plain[0] & plain[1]) / len(plain[0] | plain[1]), abs=0.02)
    drawn = weighted_samples.sample(left + right, weights)
    agree = (drawn[:4] == drawn[4:]).mean(axis=1)
    assert np.abs(agree - exact).max() < 0.3 and abs((agree - exact).mean()) < 0.12


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 21), 1), **dict.fromkeys(range(100, 130), 100)}


def test_personal_data_positions_checksums_and_masks(spark):
    texts = [
        "🎉 ann@mail.example.com, 10.0.0.256 and 10.0.0.25", "4111 1111 1111 1111 or 4111 1111 1111 1112",
        "call +1 (988) 555-2485", "pay GB82 WEST 1234 5698 7654 32", "ssn 123-45-6789", "part 123-45-6789", *ODD_TEXTS,
    ]
    docs = docs_of(spark, texts)
    rows = docs.select("doc_id", spans.described(personal_data.find_personal_data(F.col("text"))).alias("s")).orderBy("doc_id")
    assert [r.s for r in rows.collect()] == [
        "email:2:22,ip:39:48", "card:0:19", "phone:5:22", "iban:4:31", "national_id:4:15", "", *[""] * len(ODD_TEXTS)
    ]
    masked = [r.text for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked[:2] == ["🎉 <EMAIL>, 10.0.0.256 and <IP>", "<CARD> or 4111 1111 1111 1112"]
    assert masked[6:] == ODD_TEXTS


def test_context_reaches_across_neighbouring_numbers(spark):
    texts = [
        "ssn 123-45-6789, 234-56-7890", "123-45-6789 234-56-7890 ssn", "card 12 of 34: 378282246310005",
        "ssn" + " " * 28 + "123-45-6789, 234-56-7890", "🎉 ssn 12" + " 123-45-6789" * 5,
    ]
    docs = docs_of(spark, texts)
    rows = docs.select("doc_id", spans.described(personal_data.find_personal_data(F.col("text"))).alias("s")).orderBy("doc_id")
    id_at = lambda *starts: ",".join(f"national_id:{s}:{s + 11}" for s in starts)
    assert [r.s for r in rows.collect()] == [
        id_at(4, 17), id_at(0, 12), "short_card:15:30", id_at(31), id_at(9, 21, 33)
    ]
    masked = [r.text for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked[0] == "ssn <NATIONAL_ID>, <NATIONAL_ID>" and masked[2] == "card 12 of 34: <SHORT_CARD>"


def test_secrets_are_found_through_their_trigrams(spark):
    assert secret_scan.trigram_query("AKIA[A-Z]+") == {frozenset({"aki", "kia"})}
    assert secret_scan.trigram_query("(?:secret|token)=x") == {
        frozenset({"sec", "ecr", "cre", "ret", "et=", "t=x"}), frozenset({"tok", "oke", "ken", "en=", "n=x"})
    }
    assert secret_scan.trigram_query("[0-9a-f]+") == {frozenset()}
    texts = ['é Api_Key = "abc123"', "token: abc", "AKIA" + "A1" * 8, "x" + "0a" * 12, "secret=" + "0a" * 12, *ODD_TEXTS]
    rows = secret_scan.find_secrets(docs_of(spark, texts)).orderBy("doc_id").collect()
    found = [",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.secrets) for r in rows]
    assert found == ["assign:2:19", "", "access:0:20", "hex:1:25", "assign:0:31,hex:7:31", *[""] * len(ODD_TEXTS)]


def test_filters_on_results_do_not_compute_them_again(spark, capsys):
    docs = spark.createDataFrame([(1, "Made-up words for the test", "en")], "doc_id long, text string, lang string")
    predict = language_profiles.language_of(language_profiles.learn_prototypes(docs))
    for made, least in ((predict("text"), "made.score > 0"), (text_statistics.text_counts("text"), "made.n_words > 0")):
        kept = docs.select("doc_id", made.alias("made")).filter(least)
        capsys.readouterr()
        kept.explain()
        assert capsys.readouterr().out.count("ArrowEvalPython") == 1
        assert kept.count() == 1
