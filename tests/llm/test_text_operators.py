"""Text operators against the public libraries, brute force and exact round trips.

All texts, vectors and labels here are made up for the tests.
"""

from __future__ import annotations

import os
import re
import time
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tensorweave.llm import embedding_dedup, knn_join, licenses, mixing, packing, quality, simhash, token_counts, toxicity
from tensorweave.llm.graph import connected_components, local_components
from tensorweave.llm.subwords import ByteVocabulary, SubwordEncoder, encoder
from tensorweave.llm.tables import tokenizer_path
from tensorweave.session import ship_package

ODD = [
    None, "", " ", "\n", "a", "  two  spaces ", "\x1c! \x1d!", "İSTANBUL ΣΑΣ ΑΣ.", "<|endoftext|> in a text", "a" * 700, "ab" * 900,
    " " * 300 + "b", "▁▁ x▁y", "ﬁ ① 🎉 é é", "don't I'LL 12345 ½", "a\n \nb \t c", "日本語テキスト", "<s></s><0x41>", "word " * 5000,
]
DOCS = "doc_id long, text string, source string, print string, length int"


@pytest.fixture(scope="module")
def docs(spark):
    ship_package(spark)
    rows = [(i, t, ["a", "b", None][i % 3], "extra", i) for i, t in enumerate(ODD + ODD[:8])]
    return spark.createDataFrame([*rows, (None, "no id", "a", None, None), rows[4]], DOCS).repartition(3)


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_library(name):
    path = tokenizer_path(name)
    if name.endswith("model"):
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        want = [library.encode(t or "") for t in ODD]
    else:
        library = tokenizers.Tokenizer.from_file(path)
        want = [library.encode(t or "", add_special_tokens=False).ids for t in ODD]
        ids, counts = encoder(path).encode(ODD)
        assert ids.tolist() == sum(want, []) and counts.tolist() == list(map(len, want))
    assert encoder(path).count(ODD).tolist() == list(map(len, want))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_are_cut_together(name):
    vocabulary, calls = ByteVocabulary(tokenizer_path(name)), []
    search = vocabulary.find_words
    vocabulary.find_words = lambda text: calls.append(text) or search(text)
    texts = [f"word{i} it's,\n'{i}' s{i}.\nThen" for i in range(500)] + ["One text of " + " ".join(f"new{i}" for i in range(2_000))]
    ids, _ = SubwordEncoder(vocabulary).encode(texts)
    assert ids.tolist() == sum((vocabulary.library.encode(t, add_special_tokens=False).ids for t in texts), [])
    assert len(calls) <= len(texts) + 1  # the first word of each text may need a search of its own


def test_token_counts_of_null_and_long_texts(docs):
    rows = token_counts.token_counts(docs, tokenizer_path("piece_bpe_32k.model"), limit=4096).where("doc_id < 19").collect()
    assert {r.doc_id: r.over_limit for r in rows}[18] and all(r.n_tokens == r.n_bytes == 0 for r in rows if r.doc_id in (0, 1))


def test_packing_is_gapless_and_whole(docs):
    rows = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), room=64).toPandas()
    for _, group in rows.sort_values("offset").groupby("sequence_id"):
        assert group.offset.tolist() == (group.length.cumsum() - group.length).tolist() and group.length.sum() <= 64
    library = tokenizers.Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    for i in (0, 2, 13, 18):
        own = rows[rows.doc_id == i].sort_values("piece")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == library.encode(ODD[i] or "", add_special_tokens=False).ids + [0]
    assert rows.doc_id.isna().sum() == 1


def test_packing_fills_gaps_exactly():
    sequence, _ = packing.place_by_squares(np.array([6, 4, 7, 3, 5, 5, 10]), 10)
    assert len(set(sequence)) == 4


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == {i: 0 for i in range(1, 201)} | {501: 500}


def test_fingerprint_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 40)
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 2**63, 30, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 24, (30, 12), dtype=np.uint64)
    prints = np.unique(np.concatenate([centres, (centres[:, None] ^ flips ^ np.roll(flips, 1, 1)).ravel()]))
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None]) <= 2)
    ids = prints.view(np.int64)
    order = np.argsort(ids)
    place = np.argsort(order)
    want = ids[order][local_components(len(ids), place[a], place[b])[place]]
    table = spark.createDataFrame([(int(i),) for i in ids], "print long")
    found = {r.node: r.root for r in connected_components(simhash.fingerprint_links(table)).collect()}
    assert [found.get(int(i), int(i)) for i in ids] == want.tolist()


def test_near_copies_of_blank_and_repeated_texts(docs):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert rows[0].fingerprint == "0" * 16 and {rows[i].component_id for i in (0, 1, 2, 3, 19, 20)} == {0}
    assert rows[23].component_id == 4 and rows[4].component_id == 4


def test_vector_searches_equal_brute_force(spark):
    draw = np.random.default_rng(9)
    x = draw.normal(size=(300, 8))
    x[100:160] = x[0] + draw.normal(0, 0.05, (60, 8))
    x[160:170] = x[1]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [0.0] * 8), (904, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert sum(got[i].n_links for i in range(300)) >= 0.9 * (near.sum() - 300) and all(got[i].n_links <= near[i].sum() - 1 for i in range(300))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905)) and got[165].component_id == 1
    whole = np.floor(x * 256).astype(int)
    ints = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole)], "id long, vector array<long>")
    found = knn_join.top_inner_products(ints, F.col("id") % 50 == 0, k=5).collect()
    want = []
    for q in range(0, 300, 50):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        want += [(q, n + 1, i, score[i]) for n, i in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(want)
    repeated = ints.union(ints.where("id % 50 < 20"))
    assert sorted(map(tuple, knn_join.top_inner_products(repeated, F.col("id") % 50 == 0, k=5).collect())) == sorted(want)


@pytest.mark.parametrize("directions", [2, 6, 24])
def test_near_vectors_across_many_lists(spark, monkeypatch, directions):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_LIST", 40)
    draw = np.random.default_rng(directions)
    base = draw.normal(size=(600, directions))
    x = np.concatenate([base, base + draw.normal(0, 0.15, base.shape)]) @ draw.normal(size=(directions, 24)) + draw.normal(0, 0.01, (1200, 24))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = embedding_dedup.near_duplicate_vectors(table).toPandas().sort_values("vec_id").n_links.to_numpy()
    assert (found <= near).all() and found.sum() >= 0.97 * near.sum()


def test_mix_reads_all_and_keeps_the_limit(spark):
    rows = [(i, "w " * 10, "big" if i < 800 else f"small{i % 4}") for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    reads = mixing.mix_schedule(table, passes=2.0, block_tokens=2_000).toPandas()
    assert (reads[reads.turn == 0].groupby("doc_id").size() == 1).all() and reads[reads.turn == 0].doc_id.nunique() == 1000
    assert reads.groupby("doc_id").size().max() == 2 and (reads.source == "big").sum() == 800
    assert mixing.mix_documents(table).count() == len(reads)
    sizes = spark.createDataFrame([(800,), (50,), (50,)], "tokens long")
    power = np.array([800, 50, 50]) ** mixing.source_exponent(sizes, entropy=1.0)
    share = power / power.sum()
    assert -(share * np.log(share)).sum() == pytest.approx(1.0, abs=1e-6)


def test_mixed_documents_are_packed_by_their_blocks(spark):
    rows = [(i, f"w{i} " * 10, "big" if i < 800 else "small") for i in range(1000)] + [(None, "no id", None), (None, "other", None), (5, "twice", "big"), (5, "twice", "big")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    want = mixing.mix_schedule(table, block_tokens=1_000).where("doc_id != 5").toPandas().sort_values(["block", "place"])
    mixed = mixing.mix_documents(table, block_tokens=1_000)
    got = mixed.withColumn("part", F.spark_partition_id()).toPandas()
    assert (got.groupby("mix_block").part.nunique() == 1).all() and got.mix_block.is_monotonic_increasing
    assert got[got.doc_id.notna() & (got.doc_id != 5)].doc_id.astype(int).tolist() == want.doc_id.astype(int).tolist()
    assert (got.text == "twice").sum() == 2 and {"no id", "other"} <= set(got.text)
    ship_package(spark)
    packed = packing.pack_documents(mixed, tokenizer_path("word_bpe_49k.json"), block="mix_block").toPandas()
    blocks = got.groupby("doc_id").mix_block.agg(set)
    for _, ids in packed[packed.doc_id.notna()].groupby("sequence_id").doc_id:
        assert set.intersection(*(blocks[i] for i in ids))
    assert len(packed) == len(got)


def test_toxicity_and_quality_tell_held_out_texts(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    score = toxicity.toxicity(F.col("text"), toxicity.fit_toxicity(docs, labels), spark)
    rows = docs.select("doc_id", "text").join(labels, "doc_id").where(toxicity.held_out()).withColumn("score", score).toPandas()
    assert ((rows.score >= 0.5) == (rows.toxic == 1)).mean() > 0.93
    _, draw, least = quality.resample(docs, labels)
    rows = docs.select("doc_id", "text").join(labels, "doc_id").withColumn("kept", draw >= least).toPandas()
    assert (rows.kept == (rows.quality == 1)).mean() > 0.98


def test_license_notices(spark, sf001):
    plain = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").where("not rlike(lower(text), 'licen|reserved')")
    own = [(-1, "Words before.\nReleased under the MIT License.\nmore"), (-2, "All rights reserved."), (-3, None), (-4, "")]
    found = licenses.license_notices(plain.union(spark.createDataFrame(own, "doc_id long, text string"))).collect()
    assert {(r.doc_id, r.paragraph_no, r.family) for r in found} == {(-1, 1, "mit"), (-2, 0, "reserved")}


def test_telling_words_miss_no_similar_paragraph():
    draw = np.random.default_rng(3)
    texts = [text.lower().replace(",", "").split() for family in licenses.NOTICES.values() for text in family]
    telling = licenses.telling_words(texts)
    for words in texts:
        terms = {*words, *zip(words, words[1:])}
        for _ in range(300):
            left = [word for word in words if draw.random() > draw.random() / 3]
            shared = len(terms & {*left, *zip(left, left[1:])}) / len(terms)
            assert shared < licenses.SIMILARITY or telling & set(left)


def test_license_scan_classifies_every_paragraph_it_could_report(spark, sf001, monkeypatch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns = ["doc_id", "paragraph_no", "family", "similarity", "paragraph"]
    fitted = licenses.fit_license_model(docs)
    monkeypatch.setattr(licenses, "fit_license_model", lambda docs: fitted)
    found = licenses.license_notices(docs).select(columns).collect()
    monkeypatch.setattr(licenses, "notice_marks", lambda spark: [""])  # every text holds the empty string
    assert found and sorted(found) == sorted(licenses.license_notices(docs).select(columns).collect())


def test_license_threshold_covers_every_ordinary_paragraph(spark, monkeypatch):
    monkeypatch.setattr(licenses, "LEAST_PROBABILITY", 0.0)
    # made-up paragraphs, a few of them notices without the words that speak of licences
    draw = np.random.default_rng(5)
    notices = [[w for w in text.split() if not re.search(licenses.TELLING, w)] for family in licenses.NOTICES.values() for text in family]
    texts = [" ".join(draw.choice(["the", "of", "a", "tree", "for", "is", "green"], 9)) for _ in range(8_000)]
    texts += [" ".join(w for w in words if draw.random() < 0.9) for words in notices * 2]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts) if text and not re.search(licenses.TELLING, text)], "doc_id long, text string")
    model, threshold = licenses.fit_license_model(docs)
    scores = sorted((row[0] for row in licenses.classify(docs.withColumnRenamed("text", "paragraph"), model).select("probability").collect()), reverse=True)
    assert threshold == pytest.approx(scores[int(licenses.FALSE_ALARMS * len(scores))])


def test_start_of_a_known_notice_is_no_notice_of_its_own(spark):
    rows = [(1, 0, True, "apache", 0.3, "Made up.\nThis work is licensed under the"), (1, 1, False, "gpl", 1.0, "whole"), (2, 0, True, "apache", 0.3, "Other\nlicense")]
    found = spark.createDataFrame(rows, "row long, paragraph_no int, wrapped boolean, family string, similarity double, paragraph string")
    assert sorted((r.row, r.family) for r in licenses._without_overlaps(found).collect()) == [(1, "gpl"), (2, "apache")]


def test_wrapped_license_notices(spark, sf001):
    plain = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").where("not rlike(lower(text), 'licen|reserved')")
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal"
    bsd = " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions\n * are met:"
    gpl = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation"
    own = [(-1, f"A program\n\n{mit}\n"), (-2, f"/*\n{bsd}\n */"), (-3, f"# A tool for plain files\n{gpl}"), (-4, "First words.\nReleased under the MIT License.\nLast words.")]
    found = licenses.license_notices(plain.union(spark.createDataFrame(own, "doc_id long, text string"))).collect()
    assert sorted((r.doc_id, r.paragraph_no, r.family) for r in found) == [(-4, 1, "mit"), (-3, 1, "gpl"), (-2, 1, "bsd"), (-1, 2, "mit")]


def test_notices_amid_many_words(spark, sf001):
    plain = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").where("not rlike(lower(text), 'licen|reserved')")
    words = " ".join(" ".join(r.text.split()) for r in plain.orderBy("doc_id").limit(20).collect()).split()
    known = [(family, text) for family, texts in licenses.NOTICES.items() for text in texts]
    unlisted = ["Licensed under the ISC license.", "Distributed under the Sleepycat License, Version 2.", "This tool is licensed under the Ms-PL license."]
    own = [(family, text) for family, text in known] + [("unknown", text) for text in unlisted]
    rows = [(-i - 1, " ".join([*words[i : i + 500], text, *words[i + 500 : i + 1000]])) for i, (_, text) in enumerate(own)]
    found = licenses.license_notices(plain.union(spark.createDataFrame(rows, "doc_id long, text string"))).where("doc_id < 0").collect()
    families = {-i - 1: {r.family for r in found if r.doc_id == -i - 1} for i in range(len(own))}
    assert {own[-i - 1]: f for i, f in families.items() if own[-i - 1][0] not in f} == {}
