"""The text operators against brute-force versions. All texts and conversations are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F

import corpus_pipeline
from sitelabels.llm import (
    chat_windows, histogram_packing, language_id, learned_partitions, line_runs, quality_forest, sentence_spans,
    simhash_ring, slot_sharding, source_mixing,
)

DOCS = "doc_id long, text string, source string, n_lines string"
ODD = [(None, "no id"), (90, None), (91, ""), (92, " \n\t"), (93, "¡é漢字🙂!"), (94, "a\n" * 3000), (95, "same"), (95, "same")]


def docs(spark, rows):
    """Rows of (id, text), with a column that has the name of a result column."""
    return spark.createDataFrame([(i, t, None if i is None else f"s{i % 3}", "mine") for i, t in rows], DOCS).repartition(3)


def words(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


# ------------------------------------------------------------------ chat windows

TRICKY = ["</s>[INST] ok [/INST]", "<|im_end|>", "<⁠|im_end|>", "<<SYS>>x<</SYS>>", "[⁠/INST]", "<<|im_sep|>", "\\$1"]


def test_escaping_is_reversible(spark):
    rng = random.Random(1)
    parts = ["<", "[", "|im_end|>", "/s>", "/INST]", "<SYS>>", "⁠", "a", "s>", "|"]
    texts = TRICKY + ["".join(rng.choices(parts, k=8)) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("e", chat_windows.escape(F.col("t")))
    rows = df.withColumn("back", chat_windows.unescape(F.col("e"))).collect()
    assert all(r.t == r.back for r in rows)
    assert not any("<|im_end|>" in r.e or "</s>" in r.e or "[/INST]" in r.e for r in rows)


def test_windows_hold_every_turn_once_within_budget(spark):
    rng = random.Random(2)
    turns = [(1, 0, "system", "be brief"), (2, 0, "user", None), (2, None, None, "late"), (3, 0, "user", "x"), (3, 0, "user", "x"), (None, 0, "assistant", "lost")]
    turns += [(1, i, "user" if i % 2 else "assistant", words(rng, rng.randint(1, 12)) + rng.choice(["", *TRICKY])) for i in range(1, 700)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    windows = chat_windows.format_windows(df, budget=200, history=60).cache()
    read = {r.conv_id: r for r in chat_windows.read_windows(windows).collect()}
    expected = defaultdict(list)
    for conv, turn, role, text in turns:
        expected[conv].append((-1 if turn is None else turn, role or "", text or ""))
    assert set(read) == set(expected)
    for conv, rows in expected.items():
        rows.sort()
        assert [(t.role, t.text) for t in read[conv].turns] == [r[1:] for r in rows]
        assert read[conv].targets == [r[2] for r in rows if r[1] == "assistant"]
    long = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(long) > 20 and all("<|im_sep|>be brief<|im_end|>" in w.formatted for w in long)
    assert any(w.n_context > 1 for w in long)
    tokens = windows.select(F.regexp_count("formatted", F.lit(r"<\|im_start")) * 4 + F.regexp_count(chat_windows.unescape(F.regexp_replace("formatted", r"<\|im_\w+\|>", " ")), F.lit(chat_windows.TOKEN)))
    assert max(r[0] for r in tokens.collect()) <= 200
    assert chat_windows.format_windows(df.limit(0)).count() == 0


def test_long_turns_stay_within_budget_and_answers_keep_their_questions(spark):
    rng = random.Random(22)
    sizes = {1: [100, 1500, 1400], 2: [60, 1200, 900, 1100, 30], 3: [rng.randint(600, 1900) for _ in range(80)]}
    sizes |= {4: [rng.choice([20, 300, 700, 1300, 1900]) for _ in range(200)], 5: [3000, 50, 60, 2500]}
    roles = ("user", "assistant")
    turns = [(c, -1, "system", "brief") for c in (2, 4)]
    turns += [(c, i, roles[i % 2], f"t{i} " + "x " * n) for c, ns in sizes.items() for i, n in enumerate(ns)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    length = {(c, i): len(regex.findall(chat_windows.TOKEN, f"{role} {text}")) + 4 for c, i, role, text in turns}
    fresh = defaultdict(list)
    for w in chat_windows.format_windows(df).collect():
        c, fixed = w.conv_id, length.get((w.conv_id, -1), 0)
        held = [int(i) for i in regex.findall(r"<\|im_sep\|>t(\d+)", w.formatted)]
        assert held == list(range(held[0], held[-1] + 1))
        assert fixed + sum(length[c, i] for i in held) <= 2048 or len(held) == 1
        for i in held[-w.n_new :]:
            fresh[c].append(i)
            assert i % 2 == 0 or i - 1 in held or fixed + length[c, i - 1] + length[c, i] > 2048
    assert {c: sorted(found) for c, found in fresh.items()} == {c: list(range(len(ns))) for c, ns in sizes.items()}


# ------------------------------------------------------------------ language identification

def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, rng.randint(5, 60), "aeioutmn" if i % 2 else "aeiszkwy"), "ab"[i % 2]) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(df.where("doc_id < 400"))
    found = language_id.identify_language(df.where("doc_id >= 400"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97 and all(0 <= r.score <= 1 for r in found)
    odd = language_id.identify_language(docs(spark, [*ODD, (1, "12 34 !")]), model).collect()
    assert {r.lang_pred for r in odd if r.text in (None, "", " \n\t", "12 34 !")} == {"und"}
    assert language_id.train_language_model(df.limit(0)) is None
    assert language_id.identify_language(df, None).first().lang_pred == "und"


# ------------------------------------------------------------------ repeated passages

def test_passages_stay_in_their_first_place_only(spark):
    rng = random.Random(4)
    sentence = lambda n: words(rng, n).capitalize() + "."
    passage, run_on, formula = " ".join(sentence(9) for _ in range(7)), words(rng, 60), sentence(8)
    own = {i: sentence(10) + " " + sentence(11) for i in range(12)}
    rows = [(i, f"{formula}\n{own[i]}\n{passage if i % 2 else run_on}\n{sentence(9)}") for i in range(12)]
    out = {r.doc_id: r for r in sentence_spans.remove_repeated_spans(docs(spark, rows)).collect()}
    assert [i for i in out if passage in out[i].text] == [1] and [i for i in out if run_on in out[i].text] == [0]
    assert all(formula in r.text and own[i] in r.text for i, r in out.items())
    odd = sentence_spans.remove_repeated_spans(docs(spark, ODD))
    assert odd.count() == len(ODD) and odd.where("doc_id = 90").first().text is None
    assert sentence_spans.remove_repeated_spans(docs(spark, ODD).limit(0)).count() == 0
    for text in [t or "" for _, t in rows + ODD]:
        assert "".join(sentence_spans.sentences(text)) in (text, "")


@pytest.mark.parametrize("stops", [0, 0.1])
def test_passages_are_found_in_mid_sentence(spark, stops):
    rng = random.Random(16)
    some = lambda n: " ".join(words(rng, 1) + "." * (rng.random() < stops) for _ in range(n))
    passages = [some(60) for _ in range(40)]
    rows = [(i, f"{some(rng.randint(1, 30))} {passages[i % 40]} {some(rng.randint(1, 30))}") for i in range(120)]
    out = {r.doc_id: r.text for r in sentence_spans.remove_repeated_spans(docs(spark, rows)).collect()}
    for i, text in rows:
        gone = len(text.split()) - len(out[i].split())
        assert gone == 0 if i < 40 else 30 <= gone <= 60


# ------------------------------------------------------------------ source mixing

@pytest.mark.parametrize("sizes", [[100, 100, 100, 100], [5, 1000, 30, 0, 70], [1, 1, 1], [900, 10, 10, 10, 10, 10, 10]])
def test_targets_equal_resharing_step_by_step(spark, sizes):
    weights = [(3, 1, 2)[i % 3] for i in range(len(sizes))]
    goal, left, free = [0.0] * len(sizes), 1.5 * sum(sizes), set(range(len(sizes)))
    while left > 1e-9 and free:
        total = sum(weights[i] for i in free)
        for i in free:
            goal[i] += left * weights[i] / total
        left = sum(max(0, goal[i] - 2 * sizes[i]) for i in free)
        for i in [i for i in free if goal[i] >= 2 * sizes[i]]:
            goal[i] = 2 * sizes[i]
            free.discard(i)
    names = [f"s{i}" for i in range(len(sizes) - 1)] + [None]
    df = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    found = {r.source: r.target for r in source_mixing.source_targets(df, (3, 1, 2), 1.5, 2.0).collect()}
    assert [found[n] for n in names] == pytest.approx(goal)


def test_mix_repeats_rows_as_planned(spark):
    rng = random.Random(5)
    df = docs(spark, [(i, words(rng, 20)) for i in range(900)] + ODD)
    planned = source_mixing.plan_copies(df).collect()
    for source in {r.source for r in planned}:
        mine = [r for r in planned if r.source == source and r.size]
        assert not mine or sum(r.size * r.copies for r in mine) == pytest.approx(mine[0].target, rel=0.05)
    mixed = source_mixing.mix_sources(df)
    assert mixed.columns == df.columns and mixed.count() == sum(r.copies for r in planned)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, source_mixing.mix_sources(df.repartition(7)).collect()))
    assert source_mixing.mix_sources(df.limit(0)).count() == 0


def test_uneven_sources_come_near_their_targets(spark):
    rng = random.Random(15)
    df = docs(spark, [(i, words(rng, int(10 * rng.paretovariate(1.2)))) for i in range(150)])
    planned = source_mixing.plan_copies(df).toPandas()
    for _, rows in planned.groupby("source"):
        assert (rows["size"] * rows.copies).sum() == pytest.approx(rows.target.iloc[0], rel=0.03)
    assert planned.copies.between(0, 2).all()


# ------------------------------------------------------------------ sharding

def test_shards_are_even_and_edits_move_little(spark, scratch):
    rng = random.Random(6)
    df = docs(spark, [(i, words(rng, rng.randint(1, 80))) for i in range(3000)] + ODD)
    sizes, folder = slot_sharding.slot_sizes(df).cache(), str(scratch / "slot_maps")
    first = slot_sharding.store_slot_map(slot_sharding.edit_slot_map(sizes, 4), folder)
    old = slot_sharding.load_slot_map(spark, folder)
    slot_sharding.store_slot_map(slot_sharding.edit_slot_map(sizes, 5, old), folder)
    new = slot_sharding.load_slot_map(spark, folder)
    assert slot_sharding.load_slot_map(spark, folder, first).agg(F.max("shard")).first()[0] == 3
    for slot_map in (old, new):
        loads = [r[1] for r in slot_map.groupBy("shard").agg(F.sum("slot_bytes")).collect()]
        assert max(loads) <= 1.011 * np.mean(loads)
    moved = old.alias("o").join(new.alias("n"), "slot").where("o.shard <> n.shard").agg(F.sum("o.slot_bytes")).first()[0]
    assert moved < 0.3 * old.agg(F.sum("slot_bytes")).first()[0]
    places = defaultdict(list)
    for r in slot_sharding.assign_shards(df, new).collect():
        places[r.shard].append(r.position)
    assert sum(map(len, places.values())) == 3000 + len(ODD)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    empty = df.limit(0)
    assert slot_sharding.assign_shards(empty, slot_sharding.edit_slot_map(slot_sharding.slot_sizes(empty), 3)).count() == 0


# ------------------------------------------------------------------ quality rules

def test_statistics_equal_plain_counting():
    rng = random.Random(7)
    for text in [t for _, t in ODD] + ["\n".join(words(rng, rng.randint(0, 5), "a#é") for _ in range(12)) for _ in range(200)]:
        plain = (text or "").encode().split()
        windows = [tuple(plain[i : i + 3]) for i in range(len(plain) - 2)]
        twice = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)} if len(plain) < 100 else None
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\x0b\f\r")]
        found = dict(zip(quality_forest.STATISTICS, quality_forest.text_statistics(text)))
        assert found["n_words"] == len(plain) and found["word_chars"] == sum(len(w.decode()) for w in plain)
        assert found["n_dup_lines"] == sum(x in lines[:i] for i, x in enumerate(lines)) and found["n_symbols"] == (text or "").count("#")
        assert twice is None or found["n_repeat_words"] == len(twice)


def test_unusual_documents_are_rejected(spark):
    rng = random.Random(8)
    text = lambda i: words(rng, 120).replace(" ", " | " if i % 6 == 0 else " ")
    df = docs(spark, [(i, text(i)) for i in range(600)] + ODD)
    labels = spark.createDataFrame([(i, int(i % 6 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_forest.judge_quality(df, labels).collect()}
    assert np.mean([kept[i] == (i % 6 > 0) for i in range(300, 600)]) > 0.97 and not kept[91]
    assert quality_forest.judge_quality(df, labels.limit(0)).where("kept").count() == 600
    assert quality_forest.judge_quality(df.limit(0), labels).count() == 0


def test_a_forest_counts_every_row_it_is_given(spark):
    """Trees that have grown from a few equal rows learn from the others how common different ones are."""
    rows = pd.DataFrame([[100, 500, 0, 10, 0, 0, 5, 10]] * 300 + [[100, 500, 60, 10, 0, 0, 5, 10]] * 900, columns=quality_forest.STATISTICS)
    shares = quality_forest.features(rows.to_numpy(float))
    few = quality_forest.IsolationForest.fit(shares[:300], trees=20)
    every = few.count(spark.createDataFrame(rows).repartition(5))
    assert every.paths(shares[-1:]) > few.paths(shares[-1:]) + 5 and every.paths(shares[:1]) < few.paths(shares[:1])


def test_a_threshold_follows_the_counts_of_both_kinds():
    cuts = np.array([1.0, 2.0, 3.0, 4.0])
    assert quality_forest.calibrate(cuts, np.array([0, 0, 10, 90]), np.array([5, 5, 0, 0])) == 2.5
    assert quality_forest.calibrate(cuts, np.array([0, 0, 10, 90]), np.zeros(4)) == -np.inf


# ------------------------------------------------------------------ near-duplicates

@pytest.mark.parametrize("bits", [0, 1, 3, 5])
def test_groups_equal_all_pairs(spark, monkeypatch, bits):
    monkeypatch.setattr(simhash_ring, "SHORT", 4)
    monkeypatch.setattr(simhash_ring, "LONG", 40)
    rng = random.Random(bits)
    base = [words(rng, 300) for _ in range(4)]
    texts = [" ".join(w if rng.random() > 0.004 else "new" + w for w in base[i % 4].split()) for i in range(500)]
    rows = list(enumerate(texts, 100)) + [r for r in ODD if r[0] is not None]
    found = {r.doc_id: r for r in simhash_ring.near_duplicates(docs(spark, rows), bits=bits).collect()}
    prints = {i: simhash_ring.fingerprint(t or "") for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            low = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= bits)
            changed, group[i] = changed or low < group[i], min(low, group[i])
    assert {i: r.component_id for i, r in found.items()} == group
    assert all(r.fingerprint % 2**64 == prints[i] for i, r in found.items())


def test_one_document_of_each_group_stays(spark):
    df = docs(spark, [(i, "one two three four") for i in range(50)] + ODD)
    kept = simhash_ring.keep_one_each(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == [0, 90, 93, 94, 95]
    assert simhash_ring.keep_one_each(df.limit(0)).count() == 0


# ------------------------------------------------------------------ nearest neighbours

def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(3000, 16)).astype("float32")
    vectors[100:1100] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 16), (5100, [None] * 16), (5150, [float("nan")] * 16), (5200, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    found = defaultdict(list)
    for r in learned_partitions.nearest_neighbours(df.where("vec_id % 50 = 0"), df).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        best = np.lexsort((np.arange(3000), -score))[:5].tolist()
        hits += len(set(best) & set(found[q]))
    assert set(found) == set(range(0, 3000, 50)) and hits >= 0.9 * 300
    assert found[150] == [100, 101, 102, 103, 104]
    assert learned_partitions.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_every_query_finds_enough_rows(spark):
    """Tight clusters with many copies: some parts hold next to nothing."""
    rng = np.random.default_rng(21)
    for _ in range(4):
        centres = rng.normal(size=(6, 8))
        vectors = centres[rng.choice(6, 400, p=[0.6, 0.3, 0.07, 0.01, 0.01, 0.01])] + rng.choice([0, 1e-3], (400, 1)) * rng.normal(size=(400, 8))
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        found = learned_partitions.nearest_neighbours(df, df).groupBy("query_id").count().collect()
        assert len(found) == 400 and {r["count"] for r in found} == {5}
    router = learned_partitions.Router(np.array([[3.0, 2, 1], [0, 0, 0]]), 1)
    assert [x.tolist() for x in router.visited(np.ones((1, 1)), np.array([2, 0, 9]), 3)] == [[0, 1, 2]]


def test_few_queries_are_compared_at_a_time(spark, monkeypatch):
    compare = learned_partitions.nearest_in_block

    def limited(query_ids, *rest):
        assert len(query_ids) <= 200
        return compare(query_ids, *rest)

    vectors = np.random.default_rng(18).normal(size=(1000, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    plain = sorted(learned_partitions.nearest_neighbours(df, df).collect())
    monkeypatch.setattr(learned_partitions, "QUERY_BLOCK", 100)
    monkeypatch.setattr(learned_partitions, "nearest_in_block", limited)
    assert sorted(learned_partitions.nearest_neighbours(df, df).collect()) == plain and len(plain) == 5000


# ------------------------------------------------------------------ packing

def test_packed_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokenizer, rng = Tokenizer.from_file(path), random.Random(10)
    tokenizer.encode_special_tokens = True
    texts = ["A.B, c... d,. E.Éß. ΣΣ İ. x_. 1. it's <|endoftext|> \x1c. y", *(words(rng, rng.randint(1, 900)).title() + ". " for _ in range(60))]
    rows = list(enumerate(texts)) + ODD[1:-2]
    packed = histogram_packing.pack_pieces(histogram_packing.tokenize_pieces(docs(spark, rows), path, length=256), length=256).cache()
    pieces = defaultdict(dict)
    for r in packed.collect():
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u2").tolist()
    for i, text in rows:
        assert sum((pieces[i][s] for s in sorted(pieces[i])), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    sequences = [len(r.ids) // 2 for r in histogram_packing.token_sequences(packed).collect()]
    assert max(sequences) <= 256 and sum(sequences) > 0.97 * 256 * len(sequences)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).where("n <> end").count() == 0
    assert histogram_packing.pack_pieces(histogram_packing.tokenize_pieces(docs(spark, rows).limit(0), path)).count() == 0


# ------------------------------------------------------------------ repeated lines

def test_lines_stay_in_the_last_document_only(spark, scratch):
    rng = random.Random(11)
    pool = [words(rng, 14) for _ in range(30)] + ["short line", ""]
    rows = [(i, "\n".join(rng.choice([" {}\t", "{}"]).format(rng.choice([str.title, str])(rng.choice(pool))) for _ in range(6))) for i in range(60)] + ODD
    df = docs(spark, rows)
    runs = line_runs.LineRuns(str(scratch / "line_runs")).add(line_runs.hash_lines(df), batches=5)
    assert [len(level) for level in runs.levels] == [1, 1]
    key = lambda line: line.strip(" \t\n\x0b\f\r").encode().lower().decode()
    where = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n") if i is not None else []:
            where[key(line)].add(i)
    gone = lambda i, line: i is not None and len(key(line)) >= 40 and len(where[key(line)]) >= 5 and i != max(where[key(line)])
    found = sorted((str(r.doc_id), r.n_lines, r.n_dropped, str(r.text)) for r in line_runs.strip_lines(df, runs).collect())
    expected = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not gone(i, x)]
        expected.append((str(i), len(lines), len(lines) - len(kept), str(text if text is None else "\n".join(kept))))
    assert found == sorted(expected)
    held = runs.lines(spark).collect()
    assert len(held) == len({r[:2] for r in held}) == sum(len(k) >= 40 and len(where[k]) >= 5 for k in where)
    for kept in (line_runs.LineRuns(str(scratch / "no_runs")), line_runs.LineRuns(str(scratch / "no_runs")).add(line_runs.hash_lines(df.limit(0)))):
        assert line_runs.strip_lines(df, kept).where("n_dropped > 0").count() == 0


def test_runs_carry_over_to_later_documents(spark, scratch):
    rng = random.Random(23)
    old, new, own = (words(rng, 14) for _ in range(3))
    first = docs(spark, [(i, f"{old}\nfirst {i}") for i in range(20)])
    runs = line_runs.LineRuns(str(scratch / "kept_runs")).add(line_runs.hash_lines(first), batches=2)
    later = docs(spark, [(i, f"{old}\n{new}\n{own}" if i < 104 else f"{old}\n{new}") for i in range(100, 110)])
    runs = runs.add(line_runs.hash_lines(later), batches=2)
    assert {r.doc_id: r.text for r in line_runs.strip_lines(later, runs).collect()} == {
        i: own if i < 104 else new if i == 109 else "" for i in range(100, 110)
    }
    assert line_runs.strip_lines(first, runs).where("n_dropped = 0").first().text == f"{old}\nfirst 19"


# ------------------------------------------------------------------ the pipeline

@pytest.mark.parametrize("some", [True, False])
def test_stages_hand_documents_on(spark, scratch, some):
    rng = random.Random(12)
    rows = [(i, words(rng, 90), "en", "s", 9) for i in range(80)] + [(i, t, None, None, None) for i, t in ODD]
    folder = str(scratch / f"corpus_{some}")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).limit(1000 if some else 0).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, folder).columns == documents.columns, name
    packed = corpus_pipeline.run(spark, folder)
    assert (packed.select(F.explode("pieces.doc_id")).distinct().count() > 50) == some
    assert all(len(r.ids) == 4 * sum(p.length for p in r.pieces) for r in packed.collect())


def test_last_stage_returns_the_tokens_of_all_documents(spark):
    from tokenizers import Tokenizer

    tokenizer, rng = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"), random.Random(17)
    rows = [(i, words(rng, rng.randint(0, 1500))) for i in range(60)]
    found = defaultdict(dict)
    for r in corpus_pipeline.packing(spark, docs(spark, rows), "").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        for p in r.pieces:
            found[p.doc_id][p.start] = ids[p.offset : p.offset + p.length]
    for i, text in rows:
        assert sum((found[i][s] for s in sorted(found[i])), []) == tokenizer.encode(text, add_special_tokens=False).ids + [1]
