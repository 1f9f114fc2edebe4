"""The corpus operators against plain restatements of what they compute."""

from __future__ import annotations

import itertools
import random
import re
import uuid
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tallyflow.llm import (
    decontamination,
    mixing,
    quality,
    secrets,
    sharding,
    simhash,
    sketches,
    token_files,
    tokens,
    toxicity,
)
from tallyflow.llm.components import connected_components

from .conftest import SCHEMA, made_up

TOKENIZER = "word_bpe_49k.json"


def docs_of(spark, texts, sources=("a", "b", "c")):
    rows = [(i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


# Sharding


def test_differencing_beats_greedy_and_places_every_size():
    draw = random.Random(4)
    sizes = [draw.randint(1, 10_000) for _ in range(400)]
    sums = [0] * 8
    for size, part in zip(sizes, sharding.difference(sizes, 8), strict=True):
        sums[part] += size
    greedy = [0] * 8
    for size in sorted(sizes, reverse=True):
        greedy[greedy.index(min(greedy))] += size
    assert sum(sums) == sum(sizes)
    assert max(sums) - min(sums) <= max(greedy) - min(greedy)
    assert sharding.difference([8, 7, 6, 5, 4], 2).count(0) in (2, 3)
    assert sharding.difference([], 3) == [] and sharding.difference([5, 5], 1) == [0, 0]


def test_shards_are_even_whole_and_gapless(spark):
    # More groups than are differenced at once, one text over and over.
    docs = spark.range(22_000).selectExpr(
        "id AS doc_id", "CASE WHEN id % 20 = 0 THEN 'the same text' ELSE repeat(cast(id AS string), int(id % 13) + 1) END AS text")
    rows = sharding.shard_documents(docs, 8).toPandas()
    assert len(rows) == 22_000
    sums = rows.groupby("shard")["size"].sum()
    assert sums.max() - sums.min() <= 100
    assert rows[rows.doc_id % 20 == 0]["shard"].nunique() == 1
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


# Mixing


def test_targets_fill_up_and_share_the_rest(spark, texts):
    docs = docs_of(spark, texts * 5, sources=("a",) * 8 + ("b", "c"))
    plan = mixing.plan_mix(docs).toPandas()
    again = mixing.plan_mix(docs.repartition(3)).toPandas()
    sizes = plan.groupby("source")["size"].sum().to_dict()
    target, full = dict.fromkeys(sizes, 0.0), set()
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(sorted(sizes))}
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        for s in sizes:
            target[s] = 3 * sizes[s] if s in full else left * weight[s] / sum(w for t, w in weight.items() if t not in full)
        over = {s for s in sizes if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    assert full
    for source, rows in plan.groupby("source"):
        assert rows["target"].iloc[0] == pytest.approx(target[source])
        assert (rows["size"] * rows["copies"]).sum() == pytest.approx(target[source], rel=0.05)
    assert plan["copies"].max() <= 3
    assert dict(zip(plan.doc_id, plan.copies, strict=True)) == dict(zip(again.doc_id, again.copies, strict=True))


# Near duplicates


def test_close_fingerprints_equal_all_pairs(spark):
    draw = random.Random(6)
    values = {draw.getrandbits(64) for _ in range(60)}
    for value in list(values):
        for bits in (1, 2, 3, 4, 5):
            values.add(value ^ sum(1 << b for b in draw.sample(range(64), bits)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint LONG")
    for most in (1, 3, 4):
        found = {tuple(sorted(r)) for r in simhash.close_fingerprints(prints, most).collect()}
        pairs = {tuple(sorted(p)) for p in itertools.combinations(signed, 2) if ((p[0] ^ p[1]) & (1 << 64) - 1).bit_count() <= most}
        assert found == pairs


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2), (200, 201), (201, 202), (202, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a LONG, b LONG")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {i: 200 for i in (200, 201, 202)}


def test_near_copies_leave_one_document(spark, texts):
    long = " ".join(texts[:20])
    docs = docs_of(spark, [long, "something else entirely", long, long.upper(), long + " end", texts[3]])
    groups = {r.doc_id: r.component_id for r in simhash.group_near_duplicates(docs).collect()}
    assert [groups[i] for i in (0, 2, 3, 4)] == [0, 0, 0, 0] and groups[1] == 1
    assert sorted(r.doc_id for r in simhash.keep_one_per_group(docs).collect()) == [0, 1, 5]


def test_texts_that_share_an_id_stay_and_copies_without_one_go(spark, texts):
    long = [" ".join(texts[k : k + 20]) for k in (0, 20, 40, 60)]
    rows = [(1, long[0]), (1, long[1]), (None, long[2]), (None, long[2]), (None, long[3]), (4, long[3]), (3, long[3])]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    assert sorted((r.doc_id or 0, long.index(r.text)) for r in kept) == [(0, 2), (1, 0), (1, 1), (3, 3)]


# Decontamination


def test_hit_words_equal_a_plain_search(spark, texts):
    words = [t.split() for t in texts]
    items = [(1, " ".join(words[0][:30])), (2, " ".join(words[1][:13])), (3, "two words"), (4, ""), (5, None), (None, " ".join(words[2][:20]))]
    docs = [" ".join(w) for w in words[:6]] + ["x " * 500 + "Two, WORDS! " + " ".join(words[0][5:25]), "two", None, "two words two words"]
    spec = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for item, text in items:
        found = spec.findall((text or "").lower())
        for k in range(len(found) - min(13, len(found)) + 1 if found else 0):
            windows.setdefault(tuple(found[k : k + 13]), set()).add(item)
    rows = decontamination.find_passages(docs_of(spark, docs), spark.createDataFrame(items, "item_id LONG, text STRING")).collect()
    for row in rows:
        found, hit, seen = spec.findall((docs[row.doc_id] or "").lower()), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(found) - size + 1):
                if ids := windows.get(tuple(found[k : k + size])):
                    hit.update(range(k, k + size))
                    seen |= ids
        assert (row.n_words, row.n_hit) == (len(found), len(hit))
        assert row["items"] == sorted(str(i) for i in seen if i is not None)
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(found))


def test_large_benchmarks_are_searched_in_blocks(spark, texts, monkeypatch):
    items = spark.createDataFrame([(i, t) for i, t in enumerate(texts[:30])], "item_id LONG, text STRING")
    docs = docs_of(spark, texts[:40])
    whole = decontamination.find_passages(docs, items).select("doc_id", "n_words", "n_hit", "items").collect()
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 8_000)
    assert sorted(decontamination.find_passages(docs, items).select("doc_id", "n_words", "n_hit", "items").collect()) == sorted(whole)


# Tokens


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_counts_and_ids_equal_the_library(texts, name):
    odd = [None, "", " \n", "Hi <|endoftext|> you", "<|ENDOFTEXT|>", "don't WON'T 's", "aaaa aaaaaaa", "é́x Σς İ", "a\x1cb \x85 \xa0c",
           "½ ² 12", "日本語 한국어 ﬁ", "...!!! ?!'s", "x" * 3000]
    source = tokens.read_tokenizer(name)
    counter, encoder = tokens.TokenCounter(source), token_files.Encoder(source)
    expected = [counter.encode(t or "") for t in odd + texts]
    assert counter.count(odd + texts) == [len(ids) for ids in expected]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.ids(odd + texts)] == expected


def test_packed_ids_come_back():
    draw = np.random.default_rng(2)
    for size, bits in itertools.product((0, 1, 255, 256, 257, 3000), (1, 8, 16, 33, 64)):
        ids = draw.integers(0, (1 << bits) - 1, size, np.uint64, endpoint=True) >> draw.integers(0, bits, size).astype(np.uint64)
        words, starts = token_files.pack(ids)
        assert (token_files.unpack(words, starts, size) == ids).all()


def test_token_files_hold_documents_in_order(spark, texts, tmp_path):
    source = tokens.read_tokenizer(TOKENIZER)
    path = f"{tmp_path}/files"
    token_files.write_token_files(docs_of(spark, [*texts, None, ""]).repartition(5), path, source, end_id=1)
    start, encode = 0, tokens.ChunkedTokenizer(source).encode
    for row in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        ids = [*encode([*texts, "", ""][row.doc_id]), 1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


# Secrets; every key below is made up


def test_known_forms_equal_a_plain_search(spark):
    key = "AKIA" + "ABCDEFGH12345678"
    texts = [
        'é password = "abcdefghijkl1" and TOKEN:short, api_key=\'0123456789abcdef0123\'', f"{key} {key[:10]} deadbeefdeadbeef",
        "password = token: abcdefghijklmnop", "secret=secret=abcdefghijklmn", None, "nothing here", "\n" * 50 + "passwd: aaaaaaaaaaaaaaaa",
    ]
    forms = {
        "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 1, 12),
        "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18), "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
    }
    for row in secrets.find_secrets(docs_of(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        spans = sorted((m.start(), k, kind, m.end()) for k, (kind, (form, group, least)) in enumerate(forms.items())
                       for m in form.finditer(text) if len(m[group]) >= least)
        assert [(s.start, s["rank"], s.kind, s.end) for s in row.known] == spans


def test_random_strings_are_told_from_words(spark):
    draw = random.Random(8)
    symbols = secrets.ENCODINGS["base64"]
    rows = [("".join(draw.choices(symbols, k=draw.randint(24, 60))), True) for _ in range(200)]
    rows += [("".join(draw.choices(["the", "ing", "er", "tion", "and", "pre", "con"], k=9)), False) for _ in range(1000)]
    rows += [("a" * 40, False), ("0123456789" * 3, False), ("usr/local/lib/python/site-packages", False)]
    found = secrets.random_strings(spark.createDataFrame(rows, "value STRING, random BOOLEAN")).collect()
    assert sum(r.random for r in found) >= 180 and sum(not r.random for r in found) <= 10


def ordinary_strings(draw, count):
    return ["".join(draw.choices(["the", "ing", "er", "tion", "and", "pre", "con", "-", "/", "7"], k=14)) for _ in range(count)]


def test_random_strings_of_every_encoding_are_found(spark):
    draw = random.Random(12)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    kinds = {"lower": lower + digits, "upper": upper + digits, "mixed": lower + upper + digits, "base32": lower + "234567"}
    rows = [("".join(draw.choices(symbols, k=draw.choice([32, 40]))), kind) for kind, symbols in kinds.items() for _ in range(50)]
    rows += [(str(uuid.UUID(int=draw.getrandbits(128), version=4)), "uuid") for _ in range(50)]
    rows += [(value, "ordinary") for value in ordinary_strings(draw, 2000)]
    found = Counter(r.kind for r in secrets.random_strings(spark.createDataFrame(rows, "value STRING, kind STRING")).collect())
    assert all(found[kind] >= 40 for kind in [*kinds, "uuid"]) and found["ordinary"] <= 20, found


def test_long_random_strings_are_found_among_short_ordinary_ones(spark):
    draw = random.Random(13)
    rows = [("".join(draw.choices(secrets.ENCODINGS["base64"], k=size)), size) for size in (300, 800, 1600, 2000) for _ in range(20)]
    rows += [(value, 0) for value in ordinary_strings(draw, 4000)]
    found = Counter(r.size for r in secrets.random_strings(spark.createDataFrame(rows, "value STRING, size INT")).collect())
    assert all(found[size] >= 16 for size in (300, 800, 1600, 2000)) and found[0] <= 40, found


def test_keys_behind_words_are_found_with_their_span(spark):
    draw = random.Random(14)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    prefixes = ["com/api/v1/account/reset/", "live_customer_account_", "user-account-session-"]
    keys = [(prefix, "".join(draw.choices(symbols, k=32))) for prefix in prefixes for _ in range(50)]
    keys += [("customers/by-account-", str(uuid.UUID(int=draw.getrandbits(128), version=4))) for _ in range(50)]
    texts = ["see " + prefix + key + " for more" for prefix, key in keys] + ordinary_strings(draw, 2000)
    whole, part = Counter(), Counter()
    for row in secrets.find_secrets(docs_of(spark, texts)).collect():
        spans = [(s.start, s.end) for s in row.spans if s.kind == "random"]
        if row.doc_id < len(keys) and spans:
            prefix, key = keys[row.doc_id]
            start = 4 + len(prefix)
            assert len(spans) == 1 and spans[0][0] <= start and spans[0][1] == start + len(key)
            whole[prefix] += 1
            part[prefix] += spans[0][0] == start
    assert all(whole[prefix] >= 40 for prefix, _ in keys) and all(part.values()), (whole, part)


# Fingerprints


def test_next_document_and_containment(spark, texts):
    ids = [5, 1 << 50, 7, 9, -3, 8, 6]
    docs = spark.createDataFrame([(i, texts[k]) for k, i in enumerate(ids)], "doc_id LONG, text STRING")
    by_id, order = dict(zip(ids, texts, strict=False)), sorted(ids)
    for row in sketches.with_next(docs, ["text"]).collect():
        assert row.next_text == by_id[order[(order.index(row.doc_id) + 1) % len(order)]]
    whole = " ".join(texts)
    pair = spark.createDataFrame([(whole, texts[0] + " " + texts[1], "zz yy xx ww vv uu", whole)], "a STRING, b STRING, c STRING, d STRING")
    a, b, c, d = (sketches.sketch(pair[name]) for name in "abcd")
    near, far, same = pair.select(sketches.containment(a, b), sketches.containment(a, c), (a == d)).first()
    assert near > 0.9 and far == 0 and same


# Classifiers


def test_toxicity_finds_unseen_misspellings():
    clean = made_up(900, 5)
    insults = ["blockheaded", "nincompoop"]
    bad = [" ".join(insults[k % 2] if (k + i) % 25 == 0 else w for k, w in enumerate(t.split() * 2)) for i, t in enumerate(clean[:300])]
    labels = np.array([1] * 250 + [0] * 500, np.float32)
    score = toxicity.ToxicityModel.fit(bad[:250] + clean[300:800], labels).scorer()
    held = [t for t in bad[250:] if set(insults) & set(t.split())]
    assert (score(held) >= 0.7).mean() > 0.9 and (score(clean[800:]) >= 0.7).mean() < 0.05
    assert score([t.replace("nincompoop", "nincompooop").replace("blockheaded", "blockheadedd") for t in held]).mean() > 0.8
    assert 0 <= score([None])[0] == score([""])[0] <= 1


def test_quality_learns_structure_and_sums_pairs_in_linear_time():
    good, odd = made_up(500, 7), [" | ".join(t.split()) for t in made_up(500, 8)]
    labels = np.array([1] * 400 + [0] * 400, np.float32)
    lengths = [[len(t) for t in good[:400] + odd[:400]]]
    model = quality.QualityModel.fit(good[:400] + odd[:400], lengths, labels)
    right = [model.score(t, [len(t)]) >= 0.5 for t in good[400:]] + [model.score(t, [len(t)]) < 0.5 for t in odd[400:]]
    assert np.mean(right) > 0.95
    columns, values = model.features(good[0], [None])
    terms = model.weights[columns] * values[:, None]
    pairs = sum(float(terms[i, 1:] @ terms[j, 1:]) for i, j in itertools.combinations(range(len(terms)), 2))
    assert model.score(good[0], [None]) == pytest.approx(1 / (1 + np.exp(-(terms[:, 0].sum() + pairs + model.bias))))


# All of them on odd and on no rows


def results(spark, docs):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(1, 9)] + [(None, None, None)], "doc_id LONG, quality INT, toxic INT")
    items = spark.createDataFrame([(1, "a b c d e f"), (None, None)], "item_id LONG, text STRING")
    source = tokens.read_tokenizer(TOKENIZER)
    return {
        "sharding": sharding.shard_documents(docs, 3), "toxicity": toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
        "counts": tokens.count_tokens(docs, source), "mixing": mixing.plan_mix(docs),
        "quality": quality.score_quality(docs, quality.fit_quality(docs, labels)), "groups": simhash.group_near_duplicates(docs),
        "secrets": secrets.find_secrets(docs), "next": sketches.with_next(docs.select("doc_id", "text"), ["text"]),
        "passages": decontamination.find_passages(docs, items),
    }


def test_odd_rows_all_get_a_result(spark, odd_docs):
    for name, found in results(spark, odd_docs).items():
        assert len(found.collect()) == 10, name


def test_no_rows_give_no_rows(spark, no_docs):
    for name, found in results(spark, no_docs).items():
        assert found.collect() == [], name


def test_pipeline_keeps_clean_documents(spark, odd_docs, no_docs, tmp_path, texts):
    tables = str(tmp_path)
    toxic = [" ".join(w + " nincompoop" * (k % 20 == 0) for k, w in enumerate(t.split())) for t in made_up(200, 9)]
    clean = made_up(200, 10)
    spark.createDataFrame([(i, 1, int(i < 200)) for i in range(400)], "doc_id LONG, quality INT, toxic INT").write.parquet(f"{tables}/labels.parquet")
    spark.createDataFrame([(1, texts[0])], "item_id LONG, text STRING").write.parquet(f"{tables}/benchmark.parquet")
    docs_of(spark, [*toxic, *clean, texts[0]]).write.parquet(f"{tables}/documents.parquet")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, tables).collect()}
    assert len(left & set(range(200))) < 20 and len(left & set(range(200, 400))) > 190
    assert 400 not in {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, tables).collect()}
    rows = corpus_pipeline.run(spark, tables).collect()
    assert {r.shard for r in rows} == set(range(8)) and zlib.crc32(rows[0].text.encode()) == rows[0].text_crc32
    for frame in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, frame, tables).columns == frame.columns
            assert stage(spark, frame, tables).count() <= 3 * frame.count()
