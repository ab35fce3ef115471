"""The corpus operators on small made-up rows, odd ones included, against plain Python."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickframe.llm import (
    embedding_duplicates,
    jobs,
    language_models,
    mixing,
    near_duplicates,
    personal_data,
    pieces,
    quality_rules,
    quality_trees,
    repeated_lines,
    token_files,
)
from tickframe.llm.tables import saved
from tickframe.session import new_folder

DOCS = "doc_id long, text string, source string, node long, family string, signature string"
WORDS = [f"w{i}" for i in range(400)]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts():
    """Made-up texts: near copies of one base, exact copies, long, short, blank, empty and missing ones."""
    r = random.Random(3)
    base = [r.choice(WORDS) for _ in range(120)]
    rows = [None, "", " \n\t ", "one", "One", "é▁ü 門\x0b", "a b c " * 3000]
    for _ in range(40):
        copy = list(base)
        for _ in range(r.randint(0, 9)):
            copy[r.randrange(120)] = r.choice(WORDS)
        rows.append(" ".join(copy))
    for _ in range(60):
        lines = [" ".join(r.choice(WORDS) for _ in range(r.randint(0, 9))) for _ in range(r.randint(1, 9))]
        rows.append("\n".join(lines + (["shared one", "", "shared two ", "shared three"] if r.random() < 0.3 else [])))
    return rows + rows[7:12]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 9 == 0 else f"s{i % 4}", 1, "x", "y") for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def components(n, links):
    parent = list(range(n))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(n)]


def test_near_duplicates_equal_all_pairs(docs, empty):
    sets = []
    for text in texts():
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    links = [(i, j) for i in range(len(sets)) for j in range(i)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = components(len(sets), links)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, 4).collect()}
    assert [got[i].component_id for i in range(len(sets))] == want
    assert [got[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_a_large_family_is_compared_in_blocks(docs, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicates(docs, 4).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 7)
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs, 4).collect()} == whole


def test_similar_vectors_equal_all_pairs(spark, monkeypatch):
    r = np.random.default_rng(2)
    base = r.standard_normal((30, 16))
    rows = np.concatenate([r.standard_normal((200, 16)), *(b + 0.15 * r.standard_normal((8, 16)) for b in base), base[:5], base[:5]])
    rows = [row.astype(np.float32).tolist() for row in rows]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf, *[1.0] * 15], [None, *[1.0] * 15], rows[0][:8]]
    vectors = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<float>")
    units = np.array(rows, float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    want = components(len(rows), np.argwhere(linked).tolist())
    monkeypatch.setattr(embedding_duplicates, "LEAF_ROWS", 60)
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", 25)
    got = {r.vec_id: r for r in embedding_duplicates.similar_vectors(vectors).collect()}
    assert [got[i].n_links for i in range(len(rows))] == linked.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(len(rows))] == want
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(rows), len(rows) + len(odd)))
    assert embedding_duplicates.similar_vectors(vectors.where("vec_id < 0")).count() == 0


def test_mix_meets_targets(docs, empty):
    rows = mixing.mixed_sizes(docs, block_words=8).collect()
    assert sum(r.target / r.source_size * r.size for r in rows) == pytest.approx(1.5 * sum(r.size for r in rows))
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.size == len(WORD.findall(texts()[r.doc_id] or "")) and 0 <= r.taken <= 2 * r.size
        taken[r.target] += r.taken
        target[r.target] = r.source_size
    assert all(abs(taken[t] - t) <= 16 for t in target)
    again = mixing.mixed_sizes(docs.repartition(3), block_words=8)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    mixed = mixing.mixed_texts(docs, block_words=8).groupBy("doc_id").agg(F.sum(mixing.n_words("text")))
    assert dict(map(tuple, mixed.collect())) == {r.doc_id: r.taken for r in rows if r.taken}
    assert mixing.mixed_sizes(empty).count() == 0 and mixing.mixed_texts(empty).count() == 0


@pytest.mark.parametrize("mix", [mixing.mixed_sizes, mixing.mixed_texts])
def test_blocks_of_the_mix_are_not_sent_whole_to_every_task(docs, mix):
    found = mix(docs, block_words=8)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    joins = re.findall(r"(\w+) \[number#\d+, block#\w+\]", plan)
    assert "SortMergeJoin" in joins and "BroadcastHashJoin" not in joins


def test_personal_data_and_the_words_that_reveal_it(spark, docs, empty):
    # Invented people and numbers. The rare name stands next to the same address each time.
    rows = [f"{a} zorblax x.y@mail.example.com {b} +1 (555) 010-9999" for a, b in ("ka", "le", "mi", "no", "pu")]
    rows += [f"card 4111 1111 1111 1111 ip 10.0.0.{i} not 999.1.1.1 mail{i}@b.example.org" for i in range(200)]
    rows += ["Zorblax left", None, "", "@" * 2000 + "1" * 9000]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.personal_data(table).collect()}
    assert [s.kind for s in got[0].spans] == ["email", "phone"] and [s.kind for s in got[7].spans] == ["email", "ip", "card"]
    assert [(s.start, s.stop) for s in got[205].terms] == [(0, 7)] and not got[208].spans
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(table).collect()}
    assert clean[205] == "[term] left" and clean[206] is None and "[email]" in clean[7]
    assert personal_data.personal_data(empty).count() == 0


def test_words_near_personal_data_are_counted_without_a_row_for_each_text(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(personal_data, "saved", lambda df, name: stored.append(saved(df, name)) or stored[-1])
    # Invented addresses. The words near them are common in all texts, so they give nothing away.
    rows = [f"{a} please write to desk@mail.example.com soon" for a in ("ka", "le", "mi", "no")] + ["please write soon to"] * 300
    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert len(found) == 304 and not any(r.terms for r in found)
    assert stored[0].count() == 304 and all(x.count() <= 4 for x in stored[1:])


def test_trees_and_language_models_tell_good_from_bad(spark, empty):
    r = random.Random(4)
    rows = []
    for i in range(600):
        words = [r.choice(WORDS) for _ in range(r.randint(20, 60))]
        rows.append((i, " ".join(words) if i % 3 else "###".join(words).upper() + " $$$ ", int(i % 3 > 0)))
    table = spark.createDataFrame([*rows, (600, None, None), (601, "", None)], "doc_id long, text string, label int")
    known = table.where("doc_id % 5 > 0").select("doc_id", "label")
    scores = {r.doc_id: r.score for r in quality_trees.quality_scores(table.drop("label"), known).collect()}
    held_out = [i for i in range(600) if i % 5 == 0]
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in held_out]) > 0.97 and 0 <= scores[600] <= 1
    losses = {r.doc_id: r for r in language_models.scored_texts(table, known.where("label = 1")).collect()}
    assert max(losses[i].score for i in held_out if i % 3) < min(losses[i].score for i in held_out if i % 3 == 0)
    assert losses[600].score == losses[601].score == 0
    none = known.where("doc_id < 0")
    assert quality_trees.quality_scores(empty, none).count() == language_models.scored_texts(empty, none).count() == 0
    assert quality_trees.quality_scores(table, none).agg(F.avg("score")).first()[0] == 0.5


def test_language_models_know_phrases(spark):
    # Made-up texts: both kinds have the same words and letters, and differ in the order of words.
    r, rows = random.Random(5), []
    for i in range(400):
        pairs = [r.sample(range(0, 400, 2), 1)[0] for _ in range(40)]
        rows.append((i, " ".join(f"{WORDS[k]} {WORDS[k + 1]}" if i % 2 else f"{WORDS[k + 1]} {WORDS[k]}" for k in pairs)))
    table = spark.createDataFrame([*rows, (None, "w1 w2"), (7, rows[7][1])], "doc_id long, text string")
    known = table.where("doc_id % 2 = 1 AND doc_id % 5 > 0").select("doc_id")
    got = language_models.scored_texts(table, known).collect()
    scores = {r.doc_id: r.score for r in got}
    assert len(got) == 402 and all(r.n_tokens == 80 for r in got if r.doc_id is not None)
    held_out = range(0, 400, 5)
    assert max(scores[i] for i in held_out if i % 2) < min(scores[i] for i in held_out if i % 2 == 0)


def test_ledger_measures_and_policies(docs, empty):
    rows = {r.doc_id: r for r in quality_rules.judged(docs).collect()}
    for i, text in enumerate(texts()):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (rows[i].n_words, rows[i].n_repeat_words, rows[i].n_dup_lines) == (
            len(words), len(covered), len(lines) - len(set(lines)))
        assert rows[i].n_stutters == sum(a == b for a, b in zip(words, words[1:]))
        assert rows[i].base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert {r.doc_id for r in quality_rules.accepted(docs).collect()} == {i for i, r in rows.items() if r.kept}
    found = {r.rule: r for r in quality_rules.ablation(quality_rules.ledger(docs), 1).collect()}
    assert found["few_words"].n_failed == sum(r.n_words < 10 for r in rows.values())
    assert quality_rules.judged(empty).count() == 0


def test_repeated_passages_stay_once(docs, empty):
    seen, want = set(), {}
    for i, text in enumerate(texts()):
        raw = (text or "").split("\n")
        lines = [(k, line.strip()) for k, line in enumerate(raw) if WORD.search(line)]
        gone = set()
        for three in zip(lines, lines[1:], lines[2:]):
            key = tuple(line for _, line in three)
            if key in seen:
                gone.update(range(three[0][0], three[2][0] + 1))
            seen.add(key)
        want[i] = None if text is None else "\n".join(line for k, line in enumerate(raw) if k not in gone)
    got = repeated_lines.without_repeated_lines(docs)
    assert {r.doc_id: r.text for r in got.collect()} == want and set(docs.columns) < set(got.columns)
    assert repeated_lines.without_repeated_lines(empty).count() == 0


def test_repeated_passages_go_from_within_lines(spark):
    passage = "Ka le mi no. Pu ra so te! (Vu wa xo yi.) Za be ci do?"
    rows = [
        f"First one. {passage} Then more.",
        f"Another start. {passage} Another end.\nNext line.",
        "Half of it. Ka le mi no.\nPu ra so te!\n\n(Vu wa xo yi.) The rest.",
        f"Alone\n{passage}",
        "甲乙。丙丁。戊己。庚辛。",
        "壬癸。丙丁。戊己。庚辛。子丑",
        "Ka le mi no. Pu ra so te! Not the third.",
    ]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in repeated_lines.without_repeated_lines(table).collect()}
    assert got == {
        0: (rows[0], 0), 1: ("Another start. Another end.\nNext line.", 4), 2: ("Half of it. \nThe rest.", 3),
        3: ("Alone", 4), 4: (rows[4], 0), 5: ("壬癸。子丑", 3), 6: (rows[6], 0),
    }


def best_score(vocabulary, word):
    """The best sum of scores over all ways to cut a word into pieces, by trying them all."""
    shown, best = word.replace(" ", "▁"), [0.0]
    for end in range(1, len(word) + 1):
        ways = [best[end - 1] + vocabulary.byte_score]
        ways += [best[s] + vocabulary.automaton.get(shown[s:end])[2] for s in range(end) if shown[s:end] in vocabulary.automaton]
        best.append(max(ways))
    return best[-1]


def test_piece_ids_are_the_best_and_decode_exactly(docs, empty):
    model = jobs.tokenizer_file(jobs.PIECE_MODEL)
    rows = pieces.decoded(pieces.encoded(docs, model), model).collect()
    assert {r.doc_id: r.decoded for r in rows} == {i: text or "" for i, text in enumerate(texts())}
    assert sorted(pieces.encoded_and_decoded(docs, model).collect()) == sorted(rows)
    vocabulary = pieces.Vocabulary(model)
    score = {piece: value for _, piece, value in vocabulary.automaton.values()}
    for word in (" understanding", " internationalisation", "  xx", " Straße"):
        assert sum(score[i] for i in vocabulary.encode(word)) == pytest.approx(best_score(vocabulary, word))
    assert pieces.encoded(empty, model).count() == 0


def test_token_files_read_back(spark, docs, empty):
    name = jobs.tokenizer_file(jobs.WORD_TOKENIZER)
    tokenizer, at = Tokenizer.from_file(name), 0
    path = new_folder(spark, "tokens")
    token_files.write_token_file(docs, path, name, end_id=2)
    for row in token_files.read_token_file(spark, path).orderBy("doc_id").collect():
        ids = [*tokenizer.encode(texts()[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.ids) == (at, ids) and row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    path = new_folder(spark, "tokens")
    token_files.write_token_file(empty, path, name, end_id=2)
    assert token_files.read_token_file(spark, path).count() == 0


def test_pipeline_runs(spark):
    pipeline = __import__("corpus_pipeline")
    out = pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert out.count() > 0 and out.where("size(piece_ids) = 0").count() == 0
