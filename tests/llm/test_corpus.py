"""Corpus jobs against brute force, exact round trips and held-out labels, on small made-up texts."""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm import (bpe, fingerprints, likelihood, neighbours, packing, passages, quality, sharding, similar,
                          toxicity)
from tillflow.session import checkpoint_root

ODD = [None, "", "  \n ", "one", "One  two\tthree", "one two three"]


def words(rng, n, names=400):
    return " ".join(f"w{i}" for i in rng.integers(0, names, n))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    base = [words(rng, n) for n in (40, 90, 200, 300)]
    out = [*ODD, *base, base[0], base[3].upper()]
    for text in base:                       # copies with ever more words replaced
        for share in (0.01, 0.02, 0.04, 0.1):
            changed = text.split()
            for i in rng.integers(0, len(changed), max(1, int(share * len(changed)))):
                changed[i] = "other"
            out.append(" ".join(changed))
    out.append(words(rng, 30) + " " + " ".join(base[2].split()[20:90]) + " " + words(rng, 30))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 0.5, i) for i, t in enumerate(texts)] + [(1, "", 0.5, 1), (None, "no id", 0.5, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, component_id long").repartition(3)


def spelled(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_similar_groups_equal_brute_force(docs, texts):
    sets = []
    for t in texts:
        w = spelled(t)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.similar_groups(docs).collect()}
    assert got.pop(None)[1] is None
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert len(set(group)) < len(group) - 5


def test_large_groups_of_near_copies_try_few_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base, made = words(rng, 150, 10**6).split(), []
    for i in range(300):        # up to six changed words: some pairs link, others only by way of a third text
        text = list(base)
        for at in rng.integers(0, 150, rng.integers(1, 7)):
            text[at] = f"x{i}"
        made.append(" ".join(text))
    tried, links = [], similar._links
    monkeypatch.setattr(similar, "_links", lambda pairs, *rest: tried.append(pairs.count()) or links(pairs, *rest))
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in similar.similar_groups(rows).collect()}
    sets = [{tuple(t.split()[k:k + 5]) for k in range(146)} for t in made]
    group = list(range(300))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert got == dict(enumerate(group))
    assert sum(tried[1:]) < len(made) / 2, tried     # after each group's first member


def test_repeated_ids_keep_their_own_texts(spark):
    rng = np.random.default_rng(8)
    a, b, c = (words(rng, 60) for _ in range(3))
    near = a + " and more"
    rows = [(1, a), (1, b), (1, b), (2, near), (3, c), (3, near), (4, b.upper()), (5, ""), (5, None), (None, a)]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id int, text string, node int, `text.hash` string")
    groups = {(r["doc_id"], r["component_id"]) for r in similar.similar_groups(table).collect()}
    assert groups == {(1, 1), (2, 1), (3, 1), (4, 1), (5, 5), (None, None)}
    left = similar.without_similar(table)
    assert left.columns == table.columns
    kept = sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=repr)
    assert kept == sorted([(1, a), (1, b), (3, c), (5, ""), (5, None), (None, a)], key=repr)


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(1)
    for _ in range(1500):
        n = int(rng.integers(1, 300))
        one = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2))
        drop = int(rng.integers(0, n // 5 + 1))
        other = np.unique(np.append(one[drop:], rng.integers(0, 1 << 63, int(rng.integers(0, n // 5 + 1))).astype(np.uint64)))
        shared = len(np.intersect1d(one, other))
        if shared * 100 >= 80 * (len(one) + len(other) - shared):
            assert len(np.intersect1d(similar.signatures(one), similar.signatures(other)))


def test_encoding_equals_the_tokenizer(texts):
    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    known, own = Tokenizer.from_file(path), bpe.ByteEncoder(path)
    rng = np.random.default_rng(2)
    cases = ["", *filter(None, texts), "a  b\n\n c \n", "x<|endoftext|>'s", "日本　語 é  ü", "aaaaaaaaaaaa"]
    cases += ["".join(rng.choice(list("ab th eing \n'sx1.-é 日"), 50)) for _ in range(300)]
    for text, ids in zip(cases, own.encode_rows(pa.array(cases))):
        assert ids.tolist() == known.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == known.decode(ids.tolist(), skip_special_tokens=False)


def test_words_are_encoded_once_and_as_in_their_text(texts, monkeypatch):
    path = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    known, own = Tokenizer.from_file(path), packing._word_tokens(path)
    rng = np.random.default_rng(4)
    cases = [t or "" for t in texts] + ["", "\u0301a e\u0301 \u00a0 x\u00a0y", "don't 12<|endoftext|>s <|endoftext|> \x01 \u200b"]
    cases += ["".join(rng.choice(list("ab TH eing \n'sx1.-é\u0301\u2028İß日"), 50)) for _ in range(500)]
    for _ in range(2):
        for text, ids in zip(cases, own.rows(pa.array(cases)), strict=True):
            assert ids.tolist() == known.encode(re.sub("[A-Z]", lambda m: m[0].lower(), text), add_special_tokens=False).ids
        own = packing._word_tokens(path)        # what the worker's next task gets
        monkeypatch.setattr(own, "encoded", lambda words: pytest.fail("encoded again") if words else (np.zeros(0, np.uint32), np.zeros(0, np.int64)))


def fewest(pieces, capacity):
    """The fewest sequences for a few pieces, by trying every place for each."""
    def tried(at, rooms):
        if at == len(pieces):
            return len(rooms)
        found = [tried(at + 1, [*rooms, capacity - pieces[at]])]
        for room in set(rooms):
            if room >= pieces[at]:
                rest = list(rooms)
                rest.remove(room)
                found.append(tried(at + 1, [*rest, room - pieces[at]]))
        return min(found)
    return tried(0, [])


def test_fixed_sets_lose_no_sequence():
    rng = np.random.default_rng(7)
    cases = [[90, 46, 46, 8, 3, 3, 3]] + [rng.integers(1, rng.choice([30, 60, 100]), 7).tolist() for _ in range(300)]
    some = 0
    for pieces in cases:
        fixed, left = packing.dominant_pairs({s: pieces.count(s) for s in set(pieces)}, 100)
        rest = [s for s, n in left.items() for _ in range(n)]
        assert sum(n for n, _ in fixed) + fewest(rest, 100) == fewest(pieces, 100), pieces
        some += bool(fixed)
    assert some > 100
    assert sum(n for n, _ in packing.plan_sequences({90: 1, 46: 2, 8: 1, 3: 3}, 100)) == 2


def test_placed_rows_are_whole(docs):
    placed = sharding.place_on_shards(docs.withColumn("shard", F.lit(1)), "doc_id", ["a", "b"], 101)
    assert placed.columns == [*docs.columns, "shard", "shard_"]
    assert placed.drop("shard", "shard_").exceptAll(docs).isEmpty() and placed.count() == docs.count()


def test_packing_is_gapless_and_small(spark, docs):
    rng = np.random.default_rng(3)
    for _ in range(30):
        counts = {int(s): int(n) for s, n in zip(rng.integers(1, 100, 20), rng.integers(1, 50, 20))}
        plan, used = packing.plan_sequences(counts, 100), dict.fromkeys(counts, 0)
        for alike, held in plan:
            assert sum(s * n for s, n in held) <= 100
            for s, n in held:
                used[s] += alike * n
        assert used == counts
        assert sum(a for a, _ in plan) <= 1.25 * sum(s * n for s, n in counts.items()) / 100 + 1 or max(counts) > 50
    rows = sorted(packing.pack_texts(docs).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    assert len(rows) == docs.count()
    end = {}
    for r in rows:
        assert r["offset"] == end.get(r["sequence_id"], 0)
        end[r["sequence_id"]] = r["offset"] + r["length"]


def test_passages_are_found_and_one_copy_stays(docs, texts):
    seen = {}
    for i, t in enumerate(texts):
        w = spelled(t)
        for p in range(len(w) - 49):
            seen.setdefault(tuple(w[p:p + 50]), []).append((i, p))
    want = {(i, k) for at in seen.values() if len(at) > 1 for i, p in at for k in range(p, p + 50)}
    found = passages.repeated_passages(docs).collect()
    assert {(r["doc_id"], k) for r in found for k in range(r["start"], r["stop"])} == want
    left = {r["doc_id"]: spelled(r["text"]) for r in passages.without_repeats(docs).collect()}
    assert {w for t in texts for w in spelled(t)} <= {w for t in left.values() for w in t}
    assert sum(map(len, left.values())) < sum(len(spelled(t)) for t in texts)
    assert left[len(texts) - 1] != spelled(texts[-1])


def test_passages_are_found_among_many_partial_copies(spark):
    rng = np.random.default_rng(7)
    lines = [" ".join(f"a{n}{i}" for i in range(20)) for n in "wxy"]        # the suffix kept starts in the middle line
    rows = [" ".join((words(rng, 9, 10**6), *part, words(rng, 9, 10**6))) for part in [lines] * 2 + [lines[:2]] * 500 + [lines[1:]] * 500]
    order = rng.permutation(len(rows)).tolist()
    made = spark.createDataFrame([(i, rows[k]) for i, k in enumerate(order)], "doc_id long, text string")
    found = {(r["doc_id"], r["start"], r["stop"]) for r in passages.repeated_passages(made).collect()}
    assert found == {(order.index(k), 9, 69) for k in (0, 1)}


def test_each_repeated_passage_stays_whole_somewhere(spark):
    rng = np.random.default_rng(8)
    one, more = words(rng, 50, 10**6), words(rng, 60, 10**6)
    long = words(rng, 80, 10**6).split()
    made = [one, f"{one} {more}", f"{one} {more}", *(" ".join(long[i:i + 60]) for i in range(0, 20, 4))]

    def stretches(texts):
        return [tuple(t.split()[p:p + 50]) for t in texts for p in range(len(t.split()) - 49)]
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in passages.without_repeats(rows).collect()}
    every = stretches(made)
    assert {s for s in every if every.count(s) > 1} <= set(stretches(left.values()))
    assert 2 not in left and len(left[1].split()) < 110


def test_base_scores_equal_word_counts(docs, texts):
    rows = likelihood.text_likelihoods(docs.where("doc_id != 1"), F.col("doc_id") % 3 != 0).collect()
    train = [w for i, t in enumerate(texts) if i % 3 and i != 1 for w in [*spelled(t), None]]
    count = {w: train.count(w) for w in set(train)}
    for r in rows:
        w = [*spelled(texts[r["doc_id"]]), None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(w), sum(x in count for x in w), len(train))
        assert r["base_score"] == pytest.approx(sum(np.log10((count.get(x, 0) + 1) / (len(train) + len(count) + 1)) for x in w))
        assert r["score"] < 0


def test_byte_likelihoods_sum_to_one():
    flat, start = likelihood.plain_bytes(np.frombuffer(b"the cat  The hat", np.uint8), np.array([0, 16]))
    assert flat.tobytes() == b"the cat the hat \n"
    model = likelihood.PartialMatches(*np.unique(likelihood.windows(flat, start), return_counts=True))
    for context in (b"", b" th", b"xx", b"at "):
        key = int.from_bytes(context, "big") << 8
        assert (10 ** model.measure(np.array([key + b for b in range(256)], np.uint64))).sum() == pytest.approx(1, abs=0.02)


def test_scores_use_the_counts_of_all_training_texts(spark):
    rng = np.random.default_rng(6)          # random letters: over a million different windows
    made = rng.integers(33, 65, (200, 10_000), np.uint8)
    flat, start = likelihood.plain_bytes(made.ravel(), np.arange(0, made.size + 1, 10_000))
    keys, learn = likelihood.windows(flat, start), np.repeat(np.arange(200) % 4 > 0, np.diff(start))
    whole = likelihood.PartialMatches(*np.unique(keys[learn], return_counts=True))
    want = np.add.reduceat(whole.measure(keys), start[:-1])
    rows = spark.createDataFrame([(i, t.tobytes().decode()) for i, t in enumerate(made)], "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r["score"] for r in likelihood.text_likelihoods(rows, F.col("doc_id") % 4 > 0).collect()}
    assert [got[i] for i in range(200)] == pytest.approx(want.tolist())


def test_scoring_stores_less_than_the_texts(spark):
    def held():
        return sum(f.stat().st_size for f in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet"))
    rng = np.random.default_rng(9)
    made = spark.createDataFrame([(i, words(rng, 2000, 10**6)) for i in range(100)], "doc_id long, text string")
    size, before = made.agg(F.sum(F.length("text"))).first()[0], held()
    assert likelihood.text_likelihoods(made, F.lit(True)).count() == 100
    assert held() - before < size / 10


@pytest.mark.parametrize("operator", [similar.without_similar, passages.without_repeats])
def test_texts_without_copies_are_not_shuffled(spark, operator):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    seed = F.when(F.col("id") % 50 == 0, 0).otherwise(F.col("id"))
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(60)), lambda k: F.sha2((seed * 100 + k).cast("string"), 256)), " ")
    made = spark.range(0, 400, 1, 4).select(F.col("id").alias("doc_id"), text.alias("text"))
    spark.conf.set(setting, "-1")           # as if the tables were large
    try:
        kept = operator(made).select("doc_id", F.spark_partition_id().alias("at")).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(r["doc_id"] for r in kept) == [i for i in range(400) if i % 50 or not i]
    alone = {(r["at"], r["doc_id"] // 100) for r in kept if r["doc_id"] % 50}
    assert len(alone) == len({at for at, _ in alone}) == 4


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 32))
    x[7] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 32), (2002, [float("nan")] * 32), (3, x[3].tolist())]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for i in range(0, 1500, 100):
        apart = np.linalg.norm(x - x[i], axis=1)
        apart[i] = np.inf
        mine = [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == i]
        assert len(mine) == 10
        hits += len(set(mine) & set(np.argsort(apart)[:10].tolist()))
    assert hits >= 0.9 * 150


def test_fingerprints_follow_edits(docs):
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(docs.where("doc_id != 1 and text is not null")).collect()}
    assert all(0 <= r[k] <= 1 for r in rows.values() for k in ("near_edited", "near_next"))
    assert rows[6]["fingerprint"] == rows[10]["fingerprint"]
    assert rows[8]["near_edited"] > 0.5 > rows[8]["near_next"]


def test_slots_are_even_and_stay():
    names = [f"s{i}" for i in range(10)]
    full, less = sharding.slot_table(names, 1009), sharding.slot_table(names[:-1], 1009)
    share = np.bincount(full)
    assert share.max() - share.min() <= 1
    assert np.mean([a == b for a, b in zip(full, less) if a != 9]) > 0.8


def test_classifiers_on_held_out_labels(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    for job, label, least in ((quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.85)):
        scored = job(spark, root).join(labels, "doc_id").where("held_out").collect()
        assert np.mean([r["predicted"] == r[label] for r in scored]) >= least


def test_empty_tables(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert not similar.similar_groups(none).count()
    assert not packing.pack_texts(none).count()
    assert not passages.repeated_passages(none).count()
    assert not likelihood.text_likelihoods(none, F.lit(True)).count()
    assert not fingerprints.fingerprint_documents(none).count()
    for fit, score in ((quality.fit_quality, quality.quality_scores), (toxicity.fit_toxicity, toxicity.toxicity_scores)):
        scored = score(docs, fit(none, labels, F.lit(True)))
        assert scored.columns[-1] == "score_" and scored.count() == docs.count()
