"""The corpus operators against brute force, on small made-up texts with odd rows among them."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barforge.llm import (
    language_model, mixing, near_duplicates, packing, quality, repetition, sharding, shared_passages, token_counts, tokens, vector_search,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, rank int"


def made_up_texts() -> list:
    """Random words with copies, near copies, shared passages, nulls, empty and long texts."""
    draw = random.Random(5)
    some = lambda n: " ".join(draw.choice(["ab", "céd", "the", "x,", "Of", "1ü", "\u00a0z"]) + str(draw.randrange(60)) for _ in range(n))
    passage = some(70)
    texts = [some(draw.randrange(1, 200)) for _ in range(60)]
    texts += [texts[3], texts[3], texts[7] + " end", passage, some(30) + "\n" + passage + " " + some(9), passage + "  " + passage]
    marked = "it's  <|endoftext|>\t\n x<|endoftext|>'s <|endoftext <|endoftext|><|endoftext|>"
    return [*texts, None, "", "  \n ", marked, some(6000), "a a a a a a a a a a a a"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 4}", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def texts_of(docs) -> dict:
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: plain.encode(text, add_special_tokens=False).ids


def test_packed_pieces_give_the_documents_back(docs, tokenizer):
    rows = packing.pack_documents(docs, tokens.tokenizer_path()).collect()
    found, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        ids = found.setdefault(r["doc_id"], [])
        assert r["start"] == len(ids)
        ids += np.frombuffer(r["ids"], "<u4").tolist()
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert found == {i: [*tokenizer(t), 0] for i, t in texts_of(docs).items()}
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY


def test_counts_after_edits_are_those_of_the_new_text(docs, tokenizer):
    edit = lambda a, b, new: F.struct(F.lit(a).alias("start"), F.lit(b).alias("stop"), F.lit(new).alias("replacement"))
    edited = docs.withColumn("edits", F.array(edit(3, 9, "'s new"), edit(7, 300, " "), edit(500, 10**6, None)))
    for r in token_counts.apply_edits(token_counts.count_tokens(edited, tokens.tokenizer_path()), tokens.tokenizer_path()).collect():
        assert r["n_tokens"] == len(tokenizer(r["text"])) and sum(r["leaves"]) == len(r["text"])


def test_edits_that_complete_or_break_the_marker(spark, tokenizer):
    filler = "word, " * 300  # leaves end here and there in it
    texts = [filler[:n] + "<endoftext|>" + filler for n in range(500, 1100, 7)] + [filler[:n] + "<|endoftext|>" + filler for n in range(500, 1100, 7)]
    rows = [(i, t, [(t.index("<") + 1, t.index("<") + 1 + (i >= len(texts) // 2), "" if i >= len(texts) // 2 else "|")]) for i, t in enumerate(texts)]
    edited = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: int, stop: int, replacement: string>>")
    for r in token_counts.apply_edits(token_counts.count_tokens(edited, tokens.tokenizer_path()), tokens.tokenizer_path()).collect():
        assert r["n_tokens"] == len(tokenizer(r["text"]))


def test_repeated_words_and_lines(docs):
    for r in repetition.judge_repetition(repetition.measure_repetition(docs)).collect():
        words = WORD.findall(r["text"] or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
        lines = [x for x in (r["text"] or "").split("\n") if WORD.search(x)]
        assert (r["n_words"], r["n_repeat_words"], r["n_dup_lines"]) == (len(words), len(inside), len(lines) - len(set(lines)))


def test_long_repeats_decide_beyond_the_base_rule(spark):
    new = iter(range(10**6))
    some = lambda n: " ".join(f"w{next(new)}" for _ in range(n))
    twelve, sixty, six = some(12), some(60), some(6)
    texts = {
        "covered": f"{twelve} {some(90)} {twelve} {some(50)}",  # 24 of 164 words stand in repeats of 12
        "longest": f"{sixty} {some(1500)} {sixty}",  # 120 of 1620 words, but 60 in a row
        "short repeats": f"{six} {some(40)} {six} {some(40)}",  # 12 of 92 words, in repeats of 6
        "clean": some(200),
    }
    rows = repetition.judge_repetition(repetition.measure_repetition(spark.createDataFrame(list(texts.items()), "name string, text string"))).collect()
    assert not any(r["base_failed"] for r in rows)
    assert {r["name"]: r["kept"] for r in rows} == {"covered": False, "longest": False, "short repeats": True, "clean": True}
    found = {r["name"]: (round(r["covered_share"] * r["n_words"]), r["longest_repeat"]) for r in rows}
    assert found == {"covered": (24, 12), "longest": (120, 60), "short repeats": (0, 6), "clean": (0, 0)}


def test_words_of_earlier_windows_are_cut(docs):
    first, got = {}, {r["doc_id"]: r for r in shared_passages.remove_shared_passages(docs).collect()}
    for i, text in sorted(texts_of(docs).items()):
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if first.get(w, i) < i for j in range(50)}
        for w in windows:
            first.setdefault(w, i)
        assert WORD.findall(got[i]["text"] or "") == [w for k, w in enumerate(words) if k not in gone]
        assert got[i]["n_removed"] == len(gone) == sum(c["stop"] - c["start"] for c in got[i]["removed"])


def test_near_duplicate_classes(docs):
    sets = {}
    for i, text in texts_of(docs).items():
        words = WORD.findall(text)
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else {i}
    label = {i: i for i in sets}
    for _ in range(4):
        for a in sets:
            for b in sets:
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()} == label


def test_exact_unigram_score(docs):
    split = lambda t: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t)), None]
    texts = {i: split(t) for i, t in texts_of(docs).items()}
    count = Counter(w for i, t in texts.items() if i % 3 for w in t)
    total = sum(count.values())
    for r in language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect():
        want = sum(np.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in texts[r["doc_id"]])
        assert r["base_score"] == pytest.approx(want) and r["score"] < 0 and r["train_tokens"] == total


def test_rare_pairs_are_known_in_a_corpus_of_many(spark):
    texts, words = 1500, 10_000  # all words differ: 15 million, and as many pairs
    word = lambda i: F.conv((F.col("id") * words + i).cast("string"), 10, 36)
    docs = spark.range(0, texts, 1, 16).select(F.col("id").alias("doc_id"), F.array_join(F.transform(F.sequence(F.lit(0), F.lit(words - 1)), word), " ").alias("text"))
    lowest = language_model.score_texts(docs, F.lit(True)).agg(F.min(F.col("score") / F.col("n_tokens"))).first()[0]
    assert lowest > np.log10(language_model.PAIR_WEIGHT) - 0.01  # each word always follows the one before it


def test_bigram_score(docs):
    split = lambda t: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t)), None]
    texts = {i: split(t) for i, t in texts_of(docs).items()}
    pairs = {i: list(zip([None, *t], t)) for i, t in texts.items()}
    count = Counter(w for i, t in texts.items() if i % 3 for w in t)
    together = Counter(p for i, t in pairs.items() if i % 3 for p in t)
    rounded = lambda n: max((int(s) for s in language_model.STEPS if s <= n), default=0)
    total, near = sum(count.values()) + 0.1 * (len(count) + 1), 0
    rows = language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    for r in rows:
        want = sum(np.log10(0.9 * (count[b] + 0.1) / total + 0.1 * rounded(together[a, b]) / max(count[a], 1)) for a, b in pairs[r["doc_id"]])
        assert r["score"] >= want - 1e-6  # the filter may take a pair for a more frequent one, never for a rarer one
        near += r["score"] <= want + 0.03 * r["n_tokens"]
    assert near >= 0.9 * len(rows)


def test_a_stored_model_scores_texts_that_it_did_not_learn(spark, docs, tmp_path):
    language_model.learn(docs.where("doc_id % 3 != 0")).write.parquet(str(tmp_path / "model"))
    model, partitions = spark.read.parquet(str(tmp_path / "model")), spark.conf.get("spark.sql.shuffle.partitions")
    together = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")  # the session may be sized otherwise by then
    try:
        rows = language_model.score(docs.where("doc_id % 3 = 0"), model).collect()
        unknown = language_model.score(docs, language_model.learn(docs.limit(0))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert len(rows) == len([i for i in together if i % 3 == 0]) and all(r["score"] == pytest.approx(together[r["doc_id"]]) for r in rows)
    assert len(unknown) == len(together) and all(r["n_known"] == r["train_tokens"] == 0 for r in unknown)


def wanted_words(sizes: dict) -> dict:
    """Targets by filling the sources up step by step: each gets its weight of what is left until it has twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(order)}
    target, left = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values())
    while left > 1e-6:
        free = [s for s in order if target[s] < 2 * sizes[s] - 1e-9]
        step = min([left / sum(weights[s] for s in free), *((2 * sizes[s] - target[s]) / weights[s] for s in free)])
        for s in free:
            target[s] += step * weights[s]
            left -= step * weights[s]
    return target


def test_mix_comes_near_its_targets(spark):
    sizes = {None: 9000, "": 20, "a": 130, "b": 70_000, "é": 5000, "web": 640, "x": 1}
    rows = [(100 * n + k, " ".join(["w"] * (size // 10 + (size % 10 if k == 0 else 0))), source, k) for n, (source, size) in enumerate(sizes.items()) for k in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, round int").repartition(3)
    mixed = mixing.mix_sources(docs).groupBy("source").agg(
        F.sum(F.when(F.col("slot").isNotNull(), F.col("stop") - F.col("start"))).alias("taken"), F.first("target").alias("target")
    )
    target = wanted_words(sizes)
    for r in mixed.collect():
        assert r["target"] == pytest.approx(target[r["source"]])
        width = max(1, min(mixing.BLOCK_WORDS, sizes[r["source"]] // mixing.LEAST_BLOCKS))
        assert abs((r["taken"] or 0) - target[r["source"]]) <= 4 * width
    assert mixing.mixed_documents(docs).columns == docs.columns  # with one called round


def test_mixed_documents_keep_the_order_of_the_schedule(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 100).alias("text"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("source"))
    found = [r["source"] for r in mixing.mixed_documents(docs).coalesce(1).collect()]
    share = found.count("a") / len(found)
    stretches = [found[i : i + 100].count("a") / 100 for i in range(0, len(found) - 100, 100)]
    assert 0.55 < share < 0.75 and max(abs(s - share) for s in stretches) < 0.12


def test_shards_hold_each_row_once(docs):
    rows = sharding.shard_documents(docs, 3).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts_of(docs))
    for shard in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_shards_have_equal_bytes_and_keep_equal_texts_together(spark):
    draw = random.Random(6)
    some = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    texts = [some(draw.randrange(10, 400)) for _ in range(3000)]
    for copies, size in ((2, 300), (40, 200), (90, 500), (150, 300)):  # up to two thirds of a shard
        texts += [some(size)] * copies
    texts += ["x" * 500] * 700  # more than fits into a shard
    rows = [(i, t, draw.choice(["en", "en", "de", None]), f"s{int(draw.paretovariate(1))}") for i, t in enumerate(texts)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 16).collect()
    size, shards = Counter(), {}
    for r in placed:
        size[r["shard"]] += len(texts[r["doc_id"]]) + 8
        shards.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert len(size) == 16 and max(size.values()) - min(size.values()) <= 2 * 508
    assert [len(s) for t, s in shards.items() if t != "x" * 500] == [1] * (len(shards) - 1)


def test_nearest_products_are_exact(spark):
    draw = np.random.default_rng(3)
    table = draw.integers(-9, 9, (300, 6)) * draw.integers(1, 5, (300, 1))
    table[100:150] = table[7]
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(900, None), (901, [])]
    got = vector_search.nearest_by_product(spark.createDataFrame(rows, "vec_id long, values array<long>"), F.col("vec_id") % 10 == 0, 5)
    want = []
    for q in range(0, 300, 10):
        others = sorted((-int(table[q] @ table[i]), i) for i in range(300) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(others)]
    assert sorted(map(tuple, got.collect())) == want


def test_nearest_products_over_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET", 16)
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 8)
    draw = np.random.default_rng(9)
    table = {i: draw.integers(-9, 10, 3 + i % 2) * int(draw.pareto(1) * 5 + 1) for i in range(600)}  # two numbers of dimensions
    table |= {600: np.zeros(3, int), 605: np.zeros(4, int), 610: np.array([7])}
    rows = [(i, v.tolist(), 1.0) for i, v in table.items()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = vector_search.nearest_by_product(spark.createDataFrame(rows, "vec_id long, values array<long>, length double"), F.col("vec_id") % 5 == 0, 4).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = []
    for q in (i for i in table if i % 5 == 0):
        others = sorted((-int(table[q] @ v), i) for i, v in table.items() if i != q and len(v) == len(table[q]))[:4]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(others)]
    assert sorted(map(tuple, got)) == want


def test_nearest_products_of_vectors_that_one_coordinate_dominates():
    draw = np.random.default_rng(4)
    table = draw.integers(-30, 31, (400, 5)).astype(float)
    table[:, 2] = 200 * np.where(np.arange(400) % 2, 1, -1)
    table = table[np.argsort(-np.linalg.norm(table, axis=1), kind="stable")]
    ids, products = np.arange(400), table @ table.T
    np.fill_diagonal(products, -np.inf)
    least = 0.9 * products.max(axis=1)  # a loose bound, as another bucket gives it
    rows, found, scores = vector_search.best_products(table, ids, least, ids, table, 5)
    want = {(q, i, int(products[q, i])) for q in range(400) for i in sorted(range(400), key=lambda i: (-products[q, i], i))[:5]}
    assert set(zip(rows.tolist(), found.tolist(), scores.tolist())) == want


def test_quality_is_learned(spark):
    draw = random.Random(2)
    good = lambda: " ".join(draw.choice(["rain", "falls", "on", "green", "hills", "today"]) + draw.choice("abcdef") for _ in range(draw.randrange(20, 90)))
    rows = [(i, good() if i % 2 else "BUY!! " * draw.randrange(9, 60)) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, label int")
    scored = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels, F.col("doc_id") % 5 != 0)
    assert all(r["predicted"] == r["doc_id"] % 2 for r in scored.where("held_out").collect())


@pytest.mark.parametrize("texts", [["same words here"] * 8, [""] * 8, [None] * 8])
def test_quality_of_texts_that_are_all_alike(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, label int")
    for known in (labels, labels.where("label = 1"), labels.limit(0)):
        rows = quality.score_quality(docs, known, F.lit(True)).collect()
        assert len(rows) == 8 and all(0 <= r["score"] <= 1 for r in rows) and len({r["score"] for r in rows}) == 1


def test_empty_tables_give_no_rows(docs):
    none = docs.limit(0)
    for result in (
        repetition.measure_repetition(none), shared_passages.remove_shared_passages(none), near_duplicates.near_duplicate_classes(none),
        language_model.score_texts(none, F.lit(True)), mixing.mix_sources(none), sharding.shard_documents(none),
        vector_search.nearest_by_product(none.select(F.col("doc_id").alias("vec_id"), F.array("doc_id").alias("values")), F.lit(True)),
    ):
        assert result.count() == 0


def test_large_buckets_lose_no_link_between_classes(spark):
    draw = random.Random(8)
    base = list(range(60))
    sets = {i: sorted({x if draw.random() > 0.08 else 100 + draw.randrange(400) for x in base}) for i in range(600)}
    together = {i: 0 for i in range(0, 600, 2)}  # half of the texts are in one class already
    texts = spark.createDataFrame([(i, [1]) for i in sets], "doc_id long, bands array<long>")
    labels = spark.createDataFrame(list(together.items()), "doc_id long, class_id long")
    items = spark.createDataFrame(list(sets.items()), "doc_id long, items array<int>")
    classes = lambda a, b: tuple(sorted((together.get(a, a), together.get(b, b))))
    similar = lambda a, b: len(set(sets[a]) & set(sets[b])) >= near_duplicates.SIMILARITY * len(set(sets[a]) | set(sets[b]))
    found = near_duplicates.links_between_classes(texts, labels, items).collect()
    assert all(r["a"] < r["b"] and similar(r["a"], r["b"]) for r in found)
    expected = {classes(a, b) for a in sets for b in range(a) if classes(a, b)[0] != classes(a, b)[1] and similar(a, b)}
    assert expected and {classes(r["a"], r["b"]) for r in found} == expected


def test_long_chain_of_links_keeps_size_estimates_small(spark, capsys):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b")
    classes = near_duplicates.linked_classes(links)
    assert {tuple(r) for r in classes.collect()} == {(n, 0) for n in range(301)}
    classes.explain("cost")
    sizes = re.findall(r"sizeInBytes=([^,)]+)", capsys.readouterr().out)
    assert sizes and all(re.fullmatch(r"[\d.]+ [KM]?i?B", size) for size in sizes)
