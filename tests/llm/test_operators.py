"""Corpus operators against brute force and exact round trips, on small made-up rows."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import (components, exact_topk, jobs, mixing, near_duplicates, packing,
                         quality_network, repeated_passages, reply_trees, token_histogram,
                         toxicity_chain, vector_groups)

WORDS = [f"w{k}" for k in range(400)]
# made up for the tests: odd texts, and a column that clashes with a result's name
ODD = [(90, None), (91, ""), (92, " \n"), (93, "one two"), (94, "one two"), (95, "é ü x")]


def text(seed: int, size: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, size))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "s", 1) for i, t in rows],
                                 "doc_id long, text string, source string, size int")


@pytest.fixture(scope="module")
def corpus():
    base = [text(k, 60) for k in range(6)]
    near = [f"{t} more" for t in base[:3]]
    shared = text(50, 30)
    return [*enumerate(base + near + base[3:5]), (40, f"a b {shared} c"), (41, f"{shared} d e"),
            (42, text(51, 9000)), *ODD]


def test_packing_round_trip(spark, corpus):
    encoder = packing.word_encoder(packing.tokenizer_path())
    docs = documents(spark, corpus + corpus[:1])
    rows = packing.power_of_two_pieces(docs, longest=64).orderBy("sequence_id").collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length == 1 << r.bucket <= 64 for r in rows)
    for doc_id, body in corpus[1:]:
        ids = np.concatenate([np.frombuffer(r.tokens, "<u4") for r in sorted(
            (r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)])
        wanted = encoder.tokenizer.encode(body or "", add_special_tokens=False).ids
        assert ids.tolist() == [*wanted, packing.END_OF_DOCUMENT]
    assert packing.power_of_two_pieces(docs.limit(0)).count() == 0


def test_histogram_answers_every_limit(spark):
    lengths = [0, 3, 3, 7, 12]
    table = spark.createDataFrame([(n,) for n in [*lengths, None]], "tokens long")
    for r in token_histogram.length_histogram(table).collect():
        assert r.truncated_total == sum(min(n, r.tokens) for n in lengths)
        assert r.docs_at_least == sum(n >= r.tokens for n in lengths)
        assert r.quantile == sum(n <= r.tokens for n in lengths) / len(lengths)


def test_parity_maps_never_overstate_a_difference():
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 300, n)).astype(np.uint64) for n in (0, 1, 5, 80, 200, 900, 900)]
    maps = near_duplicates.parity_maps(sets)
    for x, a in zip(maps, sets):
        for y, b in zip(maps, sets):
            bits = sum(int(w).bit_count() for w in (x ^ y).view(np.uint64))
            assert bits <= len(np.setxor1d(a, b))


def test_near_duplicates_match_brute_force(spark, corpus):
    def shingles(body):
        words = re.findall(r"[^\x20\x09-\x0D]+", (body or "").lower())
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in corpus}
    group = {i: i for i in sets}
    for _ in sets:
        for i, x in sets.items():
            for j, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[i] = min(group[i], group[j])
    found = near_duplicates.near_duplicate_groups(documents(spark, corpus)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (i, len(s), group[i], group[i] == i) for i, s in sets.items()}
    unknown = near_duplicates.near_duplicate_groups(documents(spark, [(None, "a b"), (1, "a b")]))
    assert {(r.doc_id, r.component_id, r.kept) for r in unknown.collect()} == {
        (None, None, True), (1, 1, True)}
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).count() == 0


def test_links_between_short_texts_are_never_missed():
    draw = np.random.default_rng(8)
    for size in (4, 8, 12, 16):
        common = size * 3 // 4
        for _ in range(20_000 // size):
            hashes = draw.integers(1, 2**63, size, dtype=np.uint64)
            for x, y in ((hashes, hashes[:common]), (hashes[1:], hashes[:size - 1])):
                if len(np.intersect1d(x, y)) * 4 >= 3 * size:
                    met = map(set, map(near_duplicates.rare_shingles, (np.sort(x), np.sort(y))))
                    assert set.intersection(*met)


def test_surplus_documents_go_whatever_their_columns_are_called(spark):
    docs = documents(spark, [(1, "a b"), (2, "A b"), (2, "A b"), (3, "c"), (None, "a b"), (4, None)])
    docs = docs.withColumnRenamed("size", "surplus")
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["1", "3", "4", "None"]


def test_signatures_estimate_similarity():
    hashes = np.random.default_rng(1).integers(1, 2**63, 900, dtype=np.uint64)
    low = near_duplicates.signatures([np.sort(hashes[:600]), np.sort(hashes[150:750])])
    assert abs((low[0] == low[1]).mean() - 0.6) < 0.15


def test_passages_match_brute_force(spark, corpus, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 2000)
    first, wanted = {}, {}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in corpus}
    for i, words in sorted(split.items()):
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    for i, words in split.items():
        gone = {p for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < i
                for p in range(k, k + 13)}
        wanted[i] = [w for p, w in enumerate(words) if p not in gone]
    found = repeated_passages.remove_repeated_passages(documents(spark, corpus))
    rows = found.select("doc.*", "n_words", "n_removed").collect()
    assert len(rows) == len(corpus)
    for r in rows:
        assert re.findall(r"[^\x20\x09-\x0D]+", r.text or "") == wanted[r.doc_id]
        assert (r.n_words, r.n_removed) == (len(split[r.doc_id]), r.n_words - len(wanted[r.doc_id]))
    assert repeated_passages.remove_repeated_passages(documents(spark, [])).count() == 0


def test_phrases_cover_every_recurring_window(monkeypatch):
    draw = np.random.default_rng(8)
    for letters in ("a", "ab", "abcdefgh"):
        # made-up texts that repeat themselves and share parts of different lengths
        base = [" ".join(draw.choice(list(letters), 60)) for _ in range(3)]
        texts = [base[k % 3][2 * a:2 * b] for k, (a, b) in enumerate(np.sort(draw.integers(0, 60, (40, 2))))]
        ids = np.sort(draw.integers(0, 30, len(texts)))
        windows = repeated_passages.document_windows(pa.array(texts), 13)
        first, wanted = {}, []
        split = [t.split() for t in texts]
        for i, words in zip(ids.tolist(), split):
            for k in range(len(words) - 12):
                first.setdefault(tuple(words[k:k + 13]), i)
        for i, words in zip(ids.tolist(), split):
            gone = {p for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < i
                    for p in range(k, k + 13)}
            wanted += [p in gone for p in range(len(words))]
        none = np.zeros(len(windows.distinct), bool)
        assert repeated_passages.repeated_words(windows, none, ids).tolist() == wanted
        assert any(wanted)
    # the automaton is what finds the words
    monkeypatch.setattr(repeated_passages, "compiled", lambda phrases: None)
    assert not repeated_passages.repeated_words(windows, none, ids).any()


def test_blocks_hold_about_equal_text(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 4000)
    rows = [(i, "x" * (1000 if i < 20 else 10)) for i in range(400)] + [(None, "x" * 50)]
    bounds, total = repeated_passages._block_bounds(documents(spark, rows))
    assert total == 23850
    held = np.bincount(np.searchsorted(bounds, [i for i, _ in rows[:-1]]), [len(t) for _, t in rows[:-1]])
    # a range of ids, here about 9 documents, is never cut
    assert len(held) >= 3 and held.max() <= 10000


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(2)
    base = draw.normal(size=(30, 6))
    rows = np.concatenate([base, base[:9] + draw.normal(0, 0.05, (9, 6)), base[:2], 3 * base[2:3]])
    odd = [None, [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [1.0, 2.0]]
    return [*enumerate(rows.tolist()), *enumerate(odd, 100)]


def test_vector_groups_match_brute_force(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    rows = np.array([v for i, v in vectors if i < 100])
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(rows))
    for _ in rows:
        group = np.array([group[near].min() for near in linked])
    wanted = {(i, int(linked[i].sum()) - 1, int(group[i])) for i in range(len(rows))}
    found = vector_groups.group_vectors(table).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == wanted | {
        (i, 0, i) for i, _ in vectors if i >= 100}
    assert vector_groups.group_vectors(table.limit(0)).count() == 0


def test_highest_products_match_brute_force(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    rows = np.floor(1024 * np.array([v for i, v in vectors if i < 100] + [[0.0] * 6])).astype(int)
    ids = np.array([i for i, _ in vectors if i < 100] + [101])
    wanted = set()
    for q in np.flatnonzero(ids % 5 == 0):
        scores = rows @ rows[q]
        best = [k for k in np.lexsort((ids, -scores)) if k != q][:4]
        wanted |= {(int(ids[q]), n + 1, int(ids[k]), int(scores[k])) for n, k in enumerate(best)}
    found = exact_topk.highest_products(table, F.col("vec_id") % 5 == 0, k=4).collect()
    assert set(map(tuple, found)) == wanted
    assert exact_topk.highest_products(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_highest_products_of_vectors_with_one_component_or_none(spark):
    rows = [(0, [-5.0]), *((k, [float(k)]) for k in range(1, 101)), (200, []), (201, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = exact_topk.highest_products(table, F.col("vec_id") % 200 == 0, scale=1).collect()
    assert set(map(tuple, found)) == {(0, k, k, -5 * k) for k in range(1, 11)} | {(200, 1, 201, 0)}


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, 100 + k) for k in range(1, 60)] + [(7, 7)]
    table = spark.createDataFrame(links, "a long, b long").repartition(7)
    found = {r.node: r.component for r in components.connected_components(table).collect()}
    assert found == {k: 0 for k in range(51)} | {100 + k: 100 for k in range(60)}


def test_mixing_meets_targets(spark):
    rows = [(k, text(k, 5 + k % 40), f"s{k % 3}" if k % 7 else None, 1) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mixing.mix_sources(docs, shard_words=2000).collect()
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert abs(sum(r["size"] * len(r.places) for r in own) - own[0].target) <= 45
        assert own[0].target <= 2 * own[0].source_size
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs, shard_words=2000).collect()))
    assert mixing.mixed_documents(docs).count() == sum(len(r.places) for r in found)
    assert mixing.mix_sources(documents(spark, ODD)).count() == len(ODD)
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_mixing_goes_on_behind_a_long_document(spark):
    rows = [(k, text(k, 10 + k % 50)) for k in range(2500)] + [(2500, text(1, 20_000))]
    found = mixing.mix_sources(documents(spark, rows), share=0.5, seed=2).collect()
    missing = found[0].target - sum(r["size"] * len(r.places) for r in found)
    assert 0 <= missing < min(r["size"] for r in found if not r.places)


def test_splitting_tree_deals_exact_quotas():
    tree = mixing.SplittingTree([40, 8, 16], 8, seed=1)
    shards = [tree.shard(s, b) for s, n in enumerate([40, 8, 16]) for b in range(n)]
    assert np.bincount(shards).tolist() == [8] * 8


def test_reply_trees(spark):
    # made-up messages: a fork, control strings, a missing parent, a repeated row
    said = r"\### x </turn>\n"
    rows = [(1, 1, None, "user", "hi", 1.0), (1, 2, 1, "assistant", said, 0.0),
            (1, 3, 1, "assistant", "better", 5.0), (1, 4, 3, "us\ner", None, None),
            (1, 4, 3, "us\ner", None, None), (2, 9, 8, None, "lost", None)]
    table = spark.createDataFrame(rows, "tree_id long, id long, parent_id long, role string, "
                                        "text string, score double")
    found = {(r.tree_id, r["rank"]): r for r in reply_trees.format_reply_trees(table).collect()}
    turns = {k: reply_trees.read_turns(r.formatted) for k, r in found.items()}
    assert turns == {(1, 1): [("user", "hi"), ("assistant", "better"), ("us\ner", "")],
                     (1, 2): [("user", "hi"), ("assistant", said)], (2, 1): [("", "lost")]}
    begin, end = found[1, 2].loss_spans[0]
    assert reply_trees.unescaped(found[1, 2].formatted[begin:end]) == said
    assert reply_trees.format_reply_trees(table, best=1).count() == 2
    with pytest.raises(ValueError):
        reply_trees.format_reply_trees(spark.createDataFrame(
            [(1, 1, 3, "u", "", 0.0), (1, 2, 1, "u", "", 0.0), (1, 3, 2, "u", "", 0.0),
             (1, 4, 3, "u", "", 0.0)], table.schema)).count()


def test_messages_without_a_conversation_are_formatted(spark):
    # made-up messages
    rows = [(None, 1, "user", "hi"), (None, 2, "assistant", "hello"), (5, 1, "user", "bye")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = jobs.formatted_conversations(table).collect()
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in found} == {(None, 2, 5), (5, 1, 0)}


def test_classifiers_learn_from_labels(spark):
    # made-up texts: junk has marks on every word, abuse has one telling word
    good = [(k, text(k, 80)) for k in range(90)]
    junk = [(200 + k, text(k, 80).replace(" ", "%% ")) for k in range(90)]
    rude = [(400 + k, text(k, 40) + " grumbling") for k in range(60)]
    docs = documents(spark, good + junk + rude + ODD)
    labels = spark.createDataFrame([(i, int(not 200 <= i < 400), int(i >= 400))
                                    for i, _ in good + junk + rude], "doc_id long, quality int, toxic int")
    seen = F.col("doc_id") % 4 > 0
    net = quality_network.fit_quality_network(docs, labels, seen)
    scores = {r.doc_id: r.score for r in quality_network.quality_scores(docs, net).collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.3) == (i < 200) for i, _ in good + junk if i % 4 == 0]) > 0.9
    assert quality_network.keep_good(docs, net).columns == docs.columns
    chain = toxicity_chain.fit_toxicity_chain(docs, labels, seen)
    toxic = {r.doc_id: r.toxic for r in toxicity_chain.toxicity_scores(docs, chain).collect()}
    assert np.mean([toxic[i] == (i >= 400) for i, _ in good + rude if i % 4 == 0]) > 0.9


def test_kinds_of_abuse_come_from_the_labelled_texts(spark):
    # made-up texts: two kinds of abuse, each with its own words
    kinds = [("grumbling", "sulking", "moping"), ("snarling", "growling", "hissing")]
    good = [(k, text(k, 40)) for k in range(200)]
    rude = [[(1000 * (n + 1) + k, f"{text(k, 40)} {words[k % 3]} {words[(k + 1) % 3]}")
             for k in range(100)] for n, words in enumerate(kinds)]
    docs = documents(spark, good + rude[0] + rude[1])
    labels = docs.select("doc_id", (F.col("doc_id") >= 1000).cast("int").alias("toxic"))
    chain = toxicity_chain.fit_toxicity_chain(docs, labels, F.col("doc_id") % 4 > 0)
    scores = np.array([r[3:] for r in toxicity_chain.toxicity_scores(docs, chain)
                       .where("doc_id % 4 = 0").orderBy("doc_id").collect()])
    found = {tuple((part > 0.5).mean(0).round().tolist()) for part in (scores[50:75], scores[75:])}
    assert found == {(1, 0), (0, 1)}
    assert (scores[:50] < 0.5).mean() > 0.9
