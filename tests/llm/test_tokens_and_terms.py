"""Piece encoding, source divergence and importance resampling. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import duckdb
import numpy as np
import pytest

from sitelabels.llm import histogram_packing, importance_resampling, jobs, piece_merges, term_divergence

DOCS = "doc_id long, text string, lang string, source string, n long, score string, ids string"
ODD = [(None, "no id at all"), (90, None), (91, ""), (92, " \n\t"), (93, "¡é漢字🙂! x▁ y"), (94, "a\n" * 3000), (95, "same same"), (95, "same same")]


def docs(spark, rows):
    """Rows of (id, text), with columns that have the names of result columns."""
    lang = lambda i: None if i is None else ("en", "fr", None)[i % 3]
    source = lambda i: None if i is None else f"s{i % 4}"
    return spark.createDataFrame([(i, t, lang(i), source(i), 7, "mine", "own") for i, t in rows], DOCS).repartition(3)


def texts(rng, n, size=40):
    return ["".join(rng.choices(["the ", "of ", "th", "ing ", "É", "ab-", "c3 ", ".\n", "A", "  ", "漢", "banana "], k=rng.randint(0, size))) for _ in range(n)]


def digest(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, scratch):
    """A folder with the tables that the jobs read."""
    rows = list(enumerate(texts(random.Random(22), 300, 150), 100)) + ODD
    path = str(scratch / "tokens-and-terms")
    docs(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, t) for i, t in enumerate(texts(random.Random(23), 9))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


# ------------------------------------------------------------------ pieces

MODEL = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def model():
    return piece_merges.load_model(MODEL)


def test_ids_and_texts_are_those_of_the_library(model, monkeypatch):
    rng = random.Random(20)
    parts = ["  ", " ", "▁", "\n", "a", "th", "e", "ing", "é", "漢", "\0", "�", "🙂", "the", "</s>", "<0x41>", "aaa", "11", "==", "  \n"]
    rows = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(4000)] + [" " * 5000, "a" * 9000, "ab" * 3000]
    for long_word in (piece_merges.LONG_WORD, 12):
        monkeypatch.setattr(piece_merges, "LONG_WORD", long_word)
        ids = model.encode([*rows, None])
        assert [x.tolist() for x in ids] == model.library.encode([*rows, ""], add_bos=True, add_eos=True)
    assert model.decode(ids) == model.library.decode([x.tolist() for x in ids])
    any_ids = [rng.choices(range(32000), k=5) + rng.choices(range(3, 259), k=3) for _ in range(2000)]
    assert model.decode([np.array(x, np.int32) for x in any_ids]) == model.library.decode(any_ids)


def test_every_document_has_the_digests_of_its_pieces(spark, folder, model):
    found = sorted(map(tuple, jobs.piece_digests(spark, folder).collect()), key=str)
    expected = []
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = model.library.encode(text or "", add_bos=True, add_eos=True)
        expected.append((doc_id, len(ids), digest(np.array(ids, "<u4").tobytes()), digest(model.library.decode(ids).encode())))
    assert found == sorted(expected, key=str)
    coded = piece_merges.encode_texts(docs(spark, ODD), MODEL)
    assert coded.columns == DOCS.replace(" long", "").replace(" string", "").split(", ") and coded.limit(0).count() == 0


# ------------------------------------------------------------------ divergence of sources

def test_divergence_equals_its_sql(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet/*.parquet')")
    expected = con.execute(jobs.source_divergence_sql()).fetchall()
    assert sorted(map(tuple, jobs.source_divergence(spark, folder).collect())) == sorted(expected) and len(expected) > 50
    assert term_divergence.source_divergence(docs(spark, ODD).limit(0)).count() == 0


@pytest.mark.parametrize("least", [1, 2, 3])
def test_terms_are_kept_by_their_documents(spark, least):
    """Equal rows, terms spread over several chunks, and terms that one document repeats."""
    rows = [(1, "a-b A.b x!"), (1, "a-b A.b x!"), (3, "(a) c c, c. c"), (6, "x? y"), (None, "y"), (None, "y"), (9, None)]
    df = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id long, text string, lang string, source string").repartition(5)
    holders, n = defaultdict(set), Counter()
    for row, (_, text) in enumerate(rows):
        for term in re.findall("[a-z]+", (text or "").lower()):
            holders[term].add(row)
            n[term] += 1
    kept = term_divergence.count_terms(term_divergence.count_chunks(df), least).collect()
    assert {r.term: r.n for r in kept} == {t: n[t] for t in holders if len(holders[t]) >= least}


# ------------------------------------------------------------------ importance resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_drawn_documents_equal_plain_scoring(spark, folder):
    rows = [(r.doc_id, *plain_features(r.text)) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    s = Counter(b for r in rows for b in r[2])
    t = Counter(b for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() for b in plain_features(r.text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    expected = []
    for doc_id, n_words, features in rows:
        h = int(digest(f"42:{'' if doc_id is None else doc_id}".encode())[:8], 16)
        weight = sum(gain[b] for b in features)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append([doc_id, len(features), weight, score, None, n_words])
    able = sorted((r for r in expected if r[5] >= 20), key=lambda r: (-r[3], r[0] or 0))
    for rank, row in enumerate(able[: 5 * len(able) // 100], 1):
        row[4] = rank
    found = jobs.benchmark_like_documents(spark, folder).collect()
    assert sorted(map(tuple, found), key=str) == sorted((tuple(r[:5]) for r in expected), key=str)
    assert sum(r[4] is not None for r in expected) > 5


def test_no_documents_or_no_words(spark):
    for df in (docs(spark, ODD).limit(0), docs(spark, [(1, None), (2, "--")])):
        scored = importance_resampling.score_documents(df, importance_resampling.bucket_gains(df, df))
        drawn = importance_resampling.draw_documents(scored)
        assert drawn.where("rank IS NOT NULL OR weight <> 0").count() == 0 and "lang" in drawn.columns


def test_words_met_again_are_not_encoded_again(monkeypatch):
    """When a worker knows too many words, it forgets those that do not come back."""
    tokens = histogram_packing.WordTokens(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    monkeypatch.setattr(histogram_packing, "KNOWN_WORDS", 3)
    learned: list[str] = []
    learn = tokens._learn
    monkeypatch.setattr(tokens, "_learn", lambda words: (learned.extend(words), learn(words)))
    texts = ["common rare odd single", "common other", "common rare"]  # made up for the test
    found = [tokens([text])[0].tolist() for text in texts]
    assert found == [tokens.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert learned.count("common") == 1 and learned.count("rare") == 2 and set(tokens.known) == {"", "common", "other", "rare"}


def test_new_words_are_encoded_as_one_text(monkeypatch):
    """Many new words of letters take one call of the tokenizer; each word still gets its own ids."""
    tokens = histogram_packing.WordTokens(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    words = ["".join(w) for w in itertools.product("aeéß", "nrt", "iouü", "lmns")]
    odd = ["don't", "a1b2", "stop!!", "e\u0301te\u0301", "漢字", "ΣΑΣ", "İx", "ªº", "\u0301", "...", "¡é,", "\x1e, a"]  # made up for the test
    expected = [tokens.tokenizer.encode(word, add_special_tokens=False).ids for word in words + odd]
    calls: list = []

    class Recorded:
        def __getattr__(self, name, of=tokens.tokenizer):
            return lambda texts, **options: (calls.append(texts), getattr(of, name)(texts, **options))[1]

    monkeypatch.setattr(tokens, "tokenizer", Recorded())
    assert tokens([" ".join(words)])[0].tolist() == sum(expected[: len(words)], [])
    assert sorted(calls[0].split()) == sorted(words) and len(calls) == 2  # the other one is for the empty word at the end
    assert [ids.tolist() for ids in tokens(words + odd)] == expected


def test_words_that_the_tokenizer_cuts_keep_their_ids(tmp_path):
    """Some tokenizers cut words of letters, so the parts of a joined text are not its words."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({"?": 0, "x": 1, "ab": 2, "c": 3}, unk_token="?"))
    cut = pre_tokenizers.Split(Regex("x"), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), cut])
    tokenizer.save(str(tmp_path / "cut.json"))
    tokens = histogram_packing.WordTokens(str(tmp_path / "cut.json"))
    assert tokens.by_word
    assert [ids.tolist() for ids in tokens(["abxc c", "cxx ab", "c"])] == [[2, 1, 3, 3], [3, 1, 1, 2], [3]]
