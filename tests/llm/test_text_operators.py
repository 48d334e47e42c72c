"""Operators on texts against plain versions, with NULLs, empty texts, repeats and clashing columns."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from vitalspark.llm import (language_id, license_scan, lm_score, mixing, packing, sharding, simhash_dedup,
                            suffix_dedup)
from vitalspark.llm import text as tx

SCHEMA = "doc_id long, text string, source string, key long, word string"
SYLLABLES = {"en": "th er on an re he in ed nd ha at en es of or".split(),
             "de": "sch ein ich ung keit ü ge ver ä be zu st".split()}


def prose(seed: int, n: int, lang: str = "en") -> list[str]:
    """Made-up words of a language's syllables."""
    draw = np.random.default_rng(seed)
    return ["".join(draw.choice(SYLLABLES[lang], draw.integers(1, 5))) for _ in range(n)]


def table(spark, texts, sources=None):
    """A document table with two columns whose names the operators use themselves."""
    rows = [(i, t, (sources or ["a"] * len(texts))[i], 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    long = " ".join(prose(1, 30000))
    return [None, "", " \n\t", "One", "ÉCOLE École", long, long, " ".join(prose(2, 300)), "Ü, " * 400]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    ones = Counter(bit for g in grams for h in [xxh64_intdigest(g.encode(), 42)] for bit in range(64) if h >> bit & 1)
    return sum(1 << bit for bit, n in ones.items() if 2 * n > len(grams))


def smallest_reachable(ids, linked):
    label = {i: i for i in ids}
    while True:
        new = {i: min([label[i], *(label[j] for j in ids if linked(i, j))]) for i in ids}
        if new == label:
            return label
        label = new


def test_simhash_groups_match_plain_comparison(spark, odd_texts):
    base = prose(5, 400)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 40, 2)]
    texts = odd_texts + [" ".join(base)] + near
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    expected = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = simhash_dedup.simhash_groups(table(spark, texts)).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == expected
    assert len(set(expected.values())) < len(texts) - 5


def test_dense_fingerprints_in_blocks(spark):
    draw = np.random.default_rng(3)
    centre = int(draw.integers(1 << 62))
    prints = sorted({centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in draw.integers(0, 62, (150, 2))}
                    | {int(x) for x in draw.integers(0, 1 << 62, 100)})
    links = simhash_dedup.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 3, block=16)
    from vitalspark.operators.graph import pair_components
    got = {r.node: r.component for r in pair_components(links).collect()}
    expected = smallest_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert {p: got.get(p, p) for p in prints} == expected


def test_one_of_each_group_stays(spark):
    text, other = " ".join(prose(8, 200)), " ".join(prose(9, 200))
    docs = table(spark, [other, text, text, None, ""])
    docs = docs.union(docs.where("doc_id = 1")).union(docs.where("doc_id = 0").selectExpr("null", "text", "source", "key", "word"))
    kept = simhash_dedup.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3]


def test_a_long_text_of_equal_words_repeats_nothing(spark):
    texts = ["0 " * 200_000, "1 " * 100, " ".join(["0"] * 70 + prose(3, 20))]
    found = suffix_dedup.repeated_passages(table(spark, texts).repartition(3)).collect()
    assert [(r.doc_id, r.first_word, r.end_word, r.other_ids) for r in found] == [(2, 0, 70, [0])]


def test_packing_round_trip(spark, odd_texts):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*odd_texts, "<|endoftext|> don't  stop\n\n now<|endoftext|>"]
    pieces = packing.pack(table(spark, texts).repartition(3), packing.default_ranks_file()).collect()
    ids = {i: [] for i in range(len(texts))}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids[p.doc_id]) and 0 < p.length == len(p.ids) // 4
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert ids == {i: exact.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    stream = 0
    for sequence, offset, length in places:
        assert sequence * 1024 + offset == stream and offset + length <= 1024
        stream += length
    last = [p for p in pieces if p.sequence_id == places[-1][0]][0]
    assert last.sequence_tokens == (stream - 1) % 1024 + 1
    assert {p.padded_length for p in pieces if p.sequence_id < places[-1][0]} == {1024}


def test_packing_without_documents(spark):
    assert packing.pack(table(spark, []), packing.default_ranks_file()).count() == 0


def plain_targets(sizes, weights=(5, 2, 1), volume=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, full = volume * sum(sizes.values()), {}
    while True:
        left = [s for s in names if s not in full]
        share = (total - sum(full.values())) / sum(weight[s] for s in left) if left else 0
        over = [s for s in left if share * weight[s] > most * sizes[s]]
        if not over:
            return full | {s: share * weight[s] for s in left}
        full |= {s: most * sizes[s] for s in over}


def test_mix_meets_targets(spark):
    draw = np.random.default_rng(4)
    sources = [*draw.choice(["a", "b", "c", "d", "e"], 1500, p=[.6, .2, .1, .05, .05]), None, None, "z"]
    texts = [" ".join(["w"] * int(n)) for n in draw.integers(0, 80, 1500)] + ["x y", None, ""]
    docs = table(spark, texts, [None if s is None else str(s) for s in sources])
    rows = mixing.mix(docs, intervals=16).collect()
    assert len(rows) == len(texts) and all(r["size"] == len((texts[r.doc_id] or "").split()) for r in rows)
    sizes = Counter()
    for r in rows:
        sizes[r.source] += r["size"]
    expected = plain_targets(sizes)
    for source in sizes:
        own = [r for r in rows if r.source == source]
        assert all(math.isclose(r.target, expected[source], abs_tol=1e-6) for r in own)
        taken = sum(r.copies * r["size"] for r in own)
        assert abs(taken - expected[source]) <= 40 and all(0 <= r.copies <= 2 for r in own)
    again = mixing.mix(docs.repartition(5), intervals=1 << 16).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in rows)
    taken = mixing.take(docs.union(docs), mixing.mix(docs.union(docs)))
    assert taken.columns == docs.columns
    assert taken.count() == sum(r.copies for r in mixing.mix(docs.union(docs)).collect())


@pytest.mark.parametrize("power", [0.0, 0.5, 2.0])
def test_mix_takes_documents_in_order_of_their_odds(spark, power):
    draw = np.random.default_rng(8)
    docs = table(spark, [" ".join(["w"] * int(n)) for n in draw.integers(0, 200, 900)],
                 [str(s) for s in draw.choice(["a", "b", "c"], 900, p=[.5, .3, .2])])
    rows = mixing.mix(docs, length_power=power, intervals=32).collect()
    for source in "abc":
        own = [r for r in rows if r.source == source]
        whole, part = divmod(own[0].target / own[0].source_size, 1)
        left, expected = part * own[0].source_size, {}
        if part:
            def rank(r):
                u = ((r.row_hash % 2**64 >> 11) + 0.5) / 2**53
                return u / (1 - u) / max(r["size"], 1) ** power
            for r in sorted(own, key=rank):
                expected[r.doc_id] = left > 0 and r["size"] / 2 <= left
                left -= r["size"]
        assert {r.doc_id: r.copies for r in own} == {r.doc_id: whole + expected.get(r.doc_id, 0) for r in own}
        again = [r["size"] for r in own if r.copies > whole]
        if power and again:
            assert np.mean(again) > np.mean([r["size"] for r in own])


def test_mix_without_documents(spark):
    assert mixing.mix(table(spark, [])).count() == 0


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.lookup_table(names, 10007), sharding.lookup_table([*names, "new"], 10007)
    counts = Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after)) / 10007
    assert 1 / 11 <= moved < 0.25
    docs = table(spark, ["x", None, "", "x"])
    docs = docs.union(docs.selectExpr("null", "text", "source", "key", "word"))
    from pyspark.sql import functions as F
    placed = sharding.place(docs, F.col("doc_id"), names).collect()
    assert len(placed) == 8 and len({r.shard for r in placed if r.doc_id is None}) == 1
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            sharding.lookup_table(bad)
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 10)


def plain_phrases(text):
    words = re.findall(license_scan.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for label, phrase in license_scan.PHRASES for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return (len(words), len(found), min(found)[0] if found else None, max(found)[0] if found else None,
            ",".join(sorted({label for _, label in found})))


def test_license_places(spark, odd_texts):
    texts = [*odd_texts, "Released under the MIT License.", "mit license, MIT-LICENSE mit", "MIT a License cc, BY cc-by",
             "x Licensed under the new Apache License, Version 2.0 y", "the GNU General Public License" + " or" * 50,
             "gnu general public", "Éapache license apache\nlicense", "MİT license mıt License"]
    docs = table(spark, texts)
    got = license_scan.scan_licenses(docs.union(docs.where("doc_id = 9"))).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_phrases(texts[r.doc_id]), texts[r.doc_id][:50]
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    notice = next(r for r in got if r.doc_id == len(odd_texts) + 3)
    assert notice.labels == "apache,apache-2.0"
    assert license_scan.scan_licenses(table(spark, [])).count() == 0


def test_languages_are_told_apart(spark, odd_texts):
    samples = {lang: [" ".join(prose(i, 80, lang)) for i in range(20)] for lang in SYLLABLES}
    labelled = spark.createDataFrame([(t, lang) for lang, texts in samples.items() for t in texts]
                                     + [(None, "en"), ("x y z", None)], "text string, lang string")
    model = language_id.fit(labelled)
    assert model.languages == ["de", "en"]
    texts = [" ".join(prose(100 + i, 12, lang)) for lang in ("de", "en") for i in range(40)]
    found, scores = language_id.predict(texts, model)
    assert sum(a == b for a, b in zip(found, ["de"] * 40 + ["en"] * 40)) >= 78
    assert ((scores >= 0) & (scores <= 1)).all()
    docs = table(spark, [*odd_texts, "12 !!", "漢字"])
    found = language_id.identify(docs.withColumnRenamed("word", "score"), model)
    assert found.columns == ["doc_id", "text", "source", "key", "lang_pred", "score"]
    got = {r.doc_id: r for r in found.collect()}
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {0, 1, 2, len(odd_texts)}
    assert got[5].lang_pred == "en"
    unlearned = language_id.identify(docs, language_id.fit(labelled.where("lang is null"))).collect()
    assert {(r.lang_pred, r.score) for r in unlearned} == {("und", 0.0)}


def test_cross_parsing_counts_longest_pieces():
    model = language_id.learn({"x": ["abcabd"], "y": ["xyz"]})
    counts, _ = language_id.phrases(["abdabc", "cabdx"], model)
    assert counts[0, 0] == 2 and counts[1, 0] == 2


def test_words_with_like_hashes_are_told_apart(spark):
    words = [f"w{i}" for i in range(3000)]
    raw = " ".join(words).encode()
    begins, ends, _ = tx.words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
    seen, alike = {}, []
    for word, h in zip(words, (tx.word_hashes(np.frombuffer(raw, np.uint8), begins, ends) >> np.uint64(48)).tolist()):
        if h in seen:
            alike.append((seen[h], word))
        seen[h] = word
    assert len(alike) > 20
    texts = []
    for i, pair in enumerate(alike):
        around = [f"p{i}x{j}" for j in range(80)]
        texts += [" ".join([*around[:40], word, *around[40:]]) for word in pair]
    assert suffix_dedup.repeated_passages(table(spark, texts)).count() == 0
    assert suffix_dedup.repeated_passages(table(spark, texts + texts[:1])).count() == 1


def test_repeated_passages_are_found_whole(spark):
    shared = prose(50, 70)
    texts = [" ".join(prose(60 + i, 60 + 9 * i) + shared + prose(90 + i, 40 + i)) for i in range(30)]
    texts += [" ".join(prose(200 + i, 300)) for i in range(20)] + [None, "", " ".join(prose(300, 20) + shared[:45] + prose(301, 20))]
    docs = table(spark, texts)
    got = {r.doc_id: r for r in suffix_dedup.repeated_passages(docs.repartition(4)).collect()}
    assert set(got) == set(range(1, 30))
    for i, r in got.items():
        assert r.first_word <= 60 + 9 * i and r.end_word >= 130 + 9 * i and r.end_word - r.first_word <= 73
        assert all(j < i for j in r.other_ids)
    cut = suffix_dedup.cut_passages(docs, suffix_dedup.repeated_passages(docs))
    assert cut.columns == docs.columns
    after = {r.doc_id: r.text for r in cut.collect()}
    assert len(after) == len(texts) and after[0] == texts[0] and after[len(texts) - 3] is None
    assert all(len(after[i].split()) <= len(texts[i].split()) - 70 for i in range(1, 30))


def repeated_words(texts, words=50):
    """Words within a window of ``words`` words that an earlier text has, by comparing all windows."""
    seen, out = {}, {}
    for i, text in enumerate(texts):
        parts = text.split()
        for at in range(len(parts) - words + 1):
            if seen.setdefault(tuple(parts[at:at + words]), i) < i:
                out.setdefault(i, set()).update(range(at, at + words))
    return out


def found_words(spark, texts):
    out = {}
    for r in suffix_dedup.repeated_passages(table(spark, texts).repartition(4)).collect():
        assert r.other_ids and all(j < r.doc_id for j in r.other_ids)
        out.setdefault(r.doc_id, set()).update(range(r.first_word, r.end_word))
    return out


def test_passages_with_a_frequent_line_are_found(spark):
    line, texts = prose(1, 40), []
    for i in range(20):
        begin, end = prose(100 + i, 20), prose(200 + i, 20)
        texts += [prose(300 + 2 * i + k, 30) + begin + line + prose(400 + 2 * i + k, 30) for k in range(2)]
        texts += [prose(500 + 2 * i + k, 30) + begin + line + end + prose(600 + 2 * i + k, 30) for k in range(2)]
        texts += [prose(700 + i, 30) + line + end + prose(800 + i, 30)]
    texts += [prose(1000 + i, 30) + line + prose(2000 + i, 30) for i in range(300)]
    texts = [" ".join(texts[i]) for i in np.random.default_rng(4).permutation(len(texts))]
    wanted = repeated_words(texts)
    assert len(wanted) >= 60 and found_words(spark, texts) == wanted


def test_ends_that_only_later_documents_share_are_found(spark):
    texts = []
    for i in range(20):
        begin, shared, end = prose(100 + i, 10), prose(200 + i, 60), prose(300 + i, 10)
        texts += [shared, *(prose(1000 + 9 * i + k, 20) + begin + shared + end + prose(2000 + 9 * i + k, 20) for k in range(4))]
    texts = [" ".join(t) for t in texts]
    wanted = repeated_words(texts)
    assert sorted(map(len, wanted.values())) == [60] * 20 + [80] * 60
    assert found_words(spark, texts) == wanted


def test_repeated_documents_and_rows(spark):
    text = "\n".join(" ".join(prose(i, 40)) for i in range(5))
    docs = table(spark, [text, text.upper(), text + " end"])
    docs = docs.union(docs.where("doc_id = 0"))
    got = suffix_dedup.repeated_passages(docs).collect()
    assert sorted((r.doc_id, r.first_word, r.end_word) for r in got) == [(1, 0, 200), (2, 0, 200)]
    assert suffix_dedup.repeated_passages(table(spark, [])).count() == 0


def test_language_model_scores(spark, odd_texts):
    from pyspark.sql import functions as F

    texts = [*odd_texts, *(" ".join(prose(i, 150, lang)) for i in range(20) for lang in SYLLABLES)]
    got = {r.doc_id: r for r in lm_score.score_texts(table(spark, texts), F.col("doc_id") % 7 != 2,
                                                      packing.default_ranks_file()).collect()}
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
             for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in words.items() if i % 7 != 2 for w in ws)
    n, kinds = sum(counts.values()), len(counts)
    for i, r in got.items():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[i]), sum(counts[w] > 0 for w in words[i]), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + kinds + 1)) for w in words[i]), rel_tol=1e-9)
        assert r.score < 0


def test_language_model_beats_subword_counts_on_held_out_texts():
    from vitalspark.llm import attention

    encode = packing.encoder(packing.default_ranks_file())
    texts = [np.array([*encode.encode_ordinary(" ".join(["", *prose(i, 150, lang)])), encode.n_vocab])
             for i in range(150) for lang in SYLLABLES]
    learned, held_out = texts[:240], texts[240:]
    classes = attention.assign_classes(learned, encode.n_vocab + 1)
    counts = 1.0 + np.bincount(np.concatenate(learned), minlength=encode.n_vocab + 1)
    inside = np.log(counts / np.bincount(classes, counts)[classes])
    model = attention.train([classes[t] for t in learned])
    got = lm_score.log10_chances(held_out, model, classes, inside)
    plain = [np.log10(counts[t] / counts.sum()).sum() for t in held_out]
    assert got.sum() > 0.93 * sum(plain)


def test_every_position_sees_at_least_17_subwords():
    from vitalspark.llm import attention

    text = np.arange(200) % 50
    seen, following, _ = attention.windows([text], 63)
    whole = seen[4:-1]
    fresh = following.shape[1]
    assert seen.shape[1] - fresh + 1 >= 17 and (whole < 50).all()


def test_language_model_learns_from_all_parts_of_all_texts(spark):
    from vitalspark.llm import attention

    n = 300
    draw = np.random.default_rng(8)
    texts = [np.append(np.concatenate([draw.integers(0, 100, 600), 100 + (np.arange(200) + i) % 150]), n - 1) for i in range(40)]
    rows = spark.createDataFrame([(t.astype("<u4").tobytes(),) for t in texts], "ids binary").repartition(3)
    model, classes = lm_score.learn(rows, np.bincount(np.concatenate(texts), minlength=n))
    assert (classes == attention.assign_classes(texts, n)).all()
    assert len(set(classes[100:250])) > 10
    late = [t[600:800] for t in texts[:5]]
    chances = lm_score.log10_chances(late, model, classes, np.zeros(n))
    assert chances.sum() > -0.5 * sum(map(len, late))


def test_language_model_learns_from_every_window():
    from vitalspark.llm import attention

    draw = np.random.default_rng(4)
    texts = [np.append(draw.integers(0, 62, n), 63) for n in (5000, 0, 3, 900)]
    shared = SimpleNamespace(value=(attention.Attention.fresh(), np.arange(64)))

    def learned(texts):
        [found] = lm_score._go_on(shared)(iter([pa.record_batch({"ids": [t.astype("<u4").tobytes() for t in texts]})]))
        return found["n"][0].as_py(), found["weights"][0].as_py()

    n, weights = learned(texts)
    assert n == len(attention.windows(texts, 63)[0])
    for i, text in enumerate(texts[1:], 1):
        assert learned([*texts[:i], np.append(5, text), *texts[i + 1:]])[1] != weights
    assert learned([texts[2]])[0] == 1


def test_attention_uses_its_working_memory_again():
    """Steps of the fit take little new memory beside what they keep: new pages would cost more time than the sums."""
    import tracemalloc

    from vitalspark.llm import attention

    seen, following, _ = attention.windows([np.random.default_rng(2).integers(0, 62, 192 * 16)], 63)
    adam = attention._Adam(attention.Attention.fresh())
    tracemalloc.start()
    try:
        adam.step(seen, following, 0.003)
        tracemalloc.reset_peak()
        kept = tracemalloc.get_traced_memory()[0]
        adam.step(seen, following, 0.003)
        assert tracemalloc.get_traced_memory()[1] - kept < 2_000_000
    finally:
        tracemalloc.stop()


def test_equal_words_are_encoded_once(monkeypatch):
    """Made-up texts, some of them with white space that subwords can reach across."""
    encode, given = packing.encoder(packing.default_ranks_file()), []
    monkeypatch.setattr(lm_score, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    monkeypatch.setattr(lm_score, "encoder", lambda _: SimpleNamespace(
        n_vocab=encode.n_vocab, decode_single_token_bytes=encode.decode_single_token_bytes,
        encode_ordinary=lambda text: given.append(text) or encode.encode_ordinary(text),
        encode_to_numpy=lambda text, **more: given.append(text) or encode.encode_to_numpy(text, **more)))
    known = np.zeros(0, np.int64)
    plain = ["It's  THE\tvery same text, \u6f22\u5b57 <|endoftext|>\n" * 200, None, "", " \n", "the the it's"]
    for texts in (plain, [*plain, "a\u00a0 \u00a0 \u3000b", "\u2003 c"]):
        given.clear()
        batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts, "learns": [True] * len(texts)})
        [found] = lm_score._read(packing.default_ranks_file(), SimpleNamespace(value=(known, known)))(iter([batch]))
        for text, ids in zip(texts, found["ids"].to_pylist()):
            words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            assert np.frombuffer(ids, "<u4").tolist() == [*encode.encode_ordinary(" " + " ".join(words)), encode.n_vocab]
        assert texts is not plain or sum(map(len, given)) < 100


def test_attention_gradient():
    from vitalspark.llm import attention

    draw = np.random.default_rng(1)
    seen, following, _ = attention.windows([draw.integers(0, 5, n) for n in (3, 40, 17)], 5)
    assert (following >= 0).sum() == 60
    model = attention.Attention.fresh(6)
    model.weights = {n: x.astype(np.float64) + draw.standard_normal(x.shape) * 0.1 for n, x in model.weights.items()}
    _, slopes = model.gradients(seen, following)
    for name, weights in model.weights.items():
        at = tuple(draw.integers(0, s) for s in weights.shape)
        losses = []
        for step in (1e-4, -2e-4):
            weights[at] += step
            losses.append(model.gradients(seen, following)[0])
        weights[at] += 1e-4
        assert math.isclose((losses[0] - losses[1]) / 2e-4, slopes[name][at], rel_tol=2e-2, abs_tol=1e-4), name


def test_languages_with_thousands_of_letters():
    """Made-up words of two scripts, most of them with letters that are not among the common ones."""
    draw = np.random.default_rng(11)
    words = {lang: ["".join(chr(first + i) for i in draw.integers(0, 2500, 2)) for _ in range(2500)]
             for lang, first in (("zh", 0x4E00), ("ko", 0xAC00))}
    rank = np.minimum(draw.zipf(1.2, 60_000) - 1, 2499).tolist()
    text = lambda lang, n, least=0: "".join(words[lang][max(least, rank.pop())] for _ in range(n))
    model = language_id.learn({lang: [text(lang, 300) for _ in range(60)] for lang in words} | {"en": [" ".join(prose(1, 3000))]})
    assert len(model.alphabet) > 1000 and len(model.rare)
    for lang in words:
        rare = "".join(w for w in words[lang] if all(c in model.alphabet[300:] for c in w))
        assert len(rare) > 200 and language_id.predict([text(lang, 100), rare], model)[0] == [lang] * 2
    piece = model.alphabet[400] + model.alphabet[2] + model.alphabet[500]
    assert language_id.phrases([piece], model)[0].min() >= 1


@pytest.mark.parametrize("notice, labels", [
    ("Licensed under the Apache License, Version 2.0", "apache,apache-2.0"),
    ("Licensed under the Apache Software License, Version 2.0 (the License)", ""),
    ("Licensed under the Mozilla Public License, Version 2.0", "mpl-2.0"),
    ("Licensed under the Educational Community License, Version 2.0", ""),
    ("It is licensed under the GNU General Public License version 2.", "gpl,gpl-2.0"),
    ("Licensed under the terms of the GNU General Public License, version 3", "gpl,gpl-3.0"),
    ("licensed under the GNU Lesser General Public License version 2.1", "lgpl-2.1"),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted", "isc"),
])
def test_notices_name_their_own_licence(spark, notice, labels):
    found = license_scan.scan_licenses(table(spark, [f"Some words. {notice} and more"])).first()
    assert found.labels == labels
