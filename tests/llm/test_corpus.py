"""The corpus operators on small made-up rows, odd ones included, against plain versions."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm import credentials, decontamination, language_model, licences, neighbours, packing, repeats, similarity, toxicity

SCHEMA = "doc_id long, text string, score string, id string"
WORDS = [f"{a}{b}" for a in ("kal", "mer", "tos", "vin", "rub", "pel") for b in ("a", "eno", "ist", "or", "umi", "ax", "it", "on")]


def prose(seed, words=60):
    """Made-up sentences of ten words."""
    drawn = np.random.default_rng(seed).choice(WORDS, words).tolist()
    return " ".join(w + "." * (k % 10 == 9) for k, w in enumerate(drawn))


def table(spark, texts):
    """Rows with other columns whose names clash with those the operators use inside."""
    return spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "é", "a" * 50_000, prose(1), prose(1)]


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD, "x <|endoftext|> y", prose(2, 9000)]
    pieces = packing.pack_documents(table(spark, texts), path, width=64, room=3).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc, text in enumerate(texts):
        mine = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.tokens) for p in mine), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    held = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == held.get(p.sequence_id, 0)
        held[p.sequence_id] = p.offset + p.length
    assert max(held.values()) <= 64


def test_nearest_vectors_equal_brute_force(spark):
    drawn = np.random.default_rng(3).normal(size=(60, 4)).round(1)
    rows = [(k, v.tolist()) for k, v in enumerate(drawn)] + [(60 + k, drawn[0].tolist()) for k in range(30)]
    odd = [(100, None), (101, []), (102, [0.0] * 4), (103, [1.0, None, 0.0, 0.0]), (104, [float("nan")] * 4), (105, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, F.col("vec_id") % 10 == 0, 5, query_block=4, block=16).collect()
    for query, vector in rows[::10]:
        scores = sorted((-float((np.array(v) * np.array(vector)).sum()), k) for k, v in rows if k != query)[:5]
        mine = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert mine == [(n + 1, k) for n, (_, k) in enumerate(scores)]


@pytest.mark.parametrize(("size", "share"), [(3, 0.9), (5, 0.8)])
def test_similar_documents_equal_brute_force(spark, size, share):
    texts = list(ODD)
    for seed in range(10, 16):
        words = prose(seed, 80).split()
        for k in range(25 if seed == 10 else 4):  # one group is larger than the limit for rare words
            texts.append(" ".join([*words[: 80 - k // 3], *[f"own{k}x{n}" for n in range(k % 4)]]))
    found = {r.doc_id: r for r in similarity.similar_documents(table(spark, texts), size=size, share=share).collect()}
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, min(1, len(words))))})
    label = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b]) - 1e-9:
                    label[a] = label[b] = min(label[a], label[b])
    assert [found[k].component_id for k in range(len(texts))] == label
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]


def test_repeated_lines_and_sentences_keep_one_copy(spark):
    shared = prose(20, 60)
    texts = [*ODD[:5], f"{prose(21)}\n{shared}\nend", f"start\n{shared}\n{prose(22)}", prose(23)]
    for cut in (repeats.remove_repeated_lines, repeats.remove_repeated_sentences):
        found = {r.doc_id: r.text for r in cut(table(spark, texts)).collect()}
        assert shared in found[5] and shared not in found[6]
        assert prose(22) in found[6] and found[7] == texts[7] and (found[0] or "") == ""


def plain_line_cuts(texts, least_words=12):
    """Texts without every line that lies in a long enough run of lines with an earlier copy."""
    first, out = {}, []
    for doc, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(line.split()) for line in lines[a:b]) >= least_words and first.setdefault(tuple(lines[a:b]), (doc, a)) != (doc, a):
                    gone.update(range(a, b))
        out.append("\n".join(line for k, line in enumerate(lines) if k not in gone))
    return out


def test_runs_of_short_lines_go_though_their_lines_stand_elsewhere(spark):
    lines = [" ".join(prose(k, 4).split()) for k in range(200, 206)]
    alone = "\n".join(f"{line}\n{prose(210 + k, 9)}" for k, line in enumerate(lines))  # each line, never the run
    run = "\n\n".join(lines)
    drawn = np.random.default_rng(9).choice(["", "one", "two words", "now three words", "and here are four"], (12, 30))
    texts = [f"\n{alone}", f"{prose(220)}\n{run}\nend", f"start\n{run}\n{prose(221)}", *map("\n".join, drawn.tolist())]
    found = {r.doc_id: r.text for r in repeats.remove_repeated_lines(table(spark, texts)).collect()}
    assert found[2] == f"start\n{prose(221)}"
    assert [found[k] for k in range(len(texts))] == plain_line_cuts(texts)


def test_long_sentences_and_ends_of_passages_go(spark):
    def plain(seed, words):
        return prose(seed, words).replace(".", "")

    long, passage = f"{plain(300, 40)}.", f"{prose(301, 30)} {plain(302, 5)}."
    texts = [f"{prose(k)} {shared} {prose(k + 50)}" for k, shared in enumerate((long, long, passage, passage), 310)]
    texts += [plain(303, 50), plain(303, 50), "same " * 40, "same " * 40, f"{plain(304, 9)} {plain(305, 90)}", f"{plain(306, 4)} {plain(305, 90)}"]
    found = {r.doc_id: r.text for r in repeats.remove_repeated_sentences(table(spark, texts)).collect()}
    assert [found[k] for k in (0, 2, 4, 8)] == [texts[k] for k in (0, 2, 4, 8)]
    assert found[1] == f"{prose(311)} {prose(361)}" and found[3] == f"{prose(313)} {prose(363)}"
    assert found[5] == found[7] == "" and len(found[9].split()) < 30


@pytest.mark.parametrize("every", [3, 4, 5])
def test_leaks_are_found_with_every_few_words_changed(spark, every):
    item = prose(33, 40).split()
    changed = [w if k % every else "other" for k, w in enumerate(item)]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontamination.find_leaks(table(spark, [prose(34), " ".join(changed)]), benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 7)]


def test_leaks_are_found_despite_changed_words(spark):
    item = prose(30, 30).split()
    changed = [w if k % 8 != 5 else "other" for k, w in enumerate(item)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    texts = [*ODD, f"{prose(31)} {' '.join(changed).upper()} {prose(32)}"]
    found = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(len(ODD), 7)]


def test_known_secrets_and_licences(spark):
    # made-up credentials, as the patterns describe them
    secret = 'é password: "abc123xyz" AKIA' + "Q7" * 9 + " " + "0af3" * 7
    found = credentials.find_secrets(table(spark, [*ODD, secret])).where(F.col("doc_id") == len(ODD)).first().found
    assert [(f.kind, f.start, f.end) for f in found] == [("assign", 2, 22), ("access", 24, 46), ("hex", 47, 75)]
    body = "MIT License\n\nCopyright (c) 2020 Some One\n\n" + licences.KNOWN_LICENCES[0][1].upper().replace(" ", "  ")
    rows = licences.find_licences(table(spark, [*ODD, body, f"x\nreleased under the MIT licence\n{prose(1)}"])).collect()
    by_id = {r.doc_id: (r.licence, r.notices) for r in rows}
    assert by_id[len(ODD)][0] == "MIT" and by_id[len(ODD) + 1] == (None, ["MIT"]) and by_id[0] == (None, [])


def test_copyright_lines_without_a_year_make_no_difference(spark):
    body = licences.KNOWN_LICENCES[0][1]
    owners = ["Copyright (c) Example Corporation.", "Copyright <YEAR> <COPYRIGHT HOLDER>", "Copyright [yyyy] [name]", "© The Example Authors", "Copyright 2020 X"]
    others = ["Copyright notice of another kind", "(c) You must keep this"]  # sentences of a text, not owners
    found = {r.doc_id: r.licence for r in licences.find_licences(table(spark, [f"{line}\n\n{body}" for line in owners + others])).collect()}
    assert [found[k] for k in range(len(found))] == ["MIT"] * len(owners) + [None] * len(others)


def test_long_licences_are_known_as_whole_texts(spark):
    folder = Path(licences.__file__).with_name("licence_texts")
    names = ["Apache-2.0", "CC0-1.0", "GPL-1.0-only", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-1.1", "MPL-2.0"]
    whole = [(folder / f"{name}.txt").read_text() for name in names]
    filled = whole[0].replace("[yyyy] [name of copyright owner]", "2021 Some One")
    terms = whole[4][: whole[4].index("How to Apply These Terms")]
    texts = [*(text.replace("\n", " \n ").upper() for text in whole), filled, terms, whole[0][:5000]]
    found = {r.doc_id: r.licence for r in licences.find_licences(table(spark, texts)).collect()}
    assert [found[k] for k in range(len(texts))] == [*names, "Apache-2.0", "GPL-3.0-only", None]


def test_toxicity_generalises_to_unseen_misspellings():
    rng = np.random.default_rng(4)
    toxic = (np.arange(400) % 2).astype(np.int64)
    rng.shuffle(toxic)
    insult = [f"grumbol{w}" for w in WORDS]  # a made-up insult with changing ends
    texts = [prose(k + 100) + (f" {insult[k % 30]} {prose(k, 5)}" if bad else "") for k, bad in enumerate(toxic)]
    model = toxicity.train(texts, toxic)
    data = [prose(900), f"{prose(901)} {insult[40]} {prose(902, 5)}", ""]
    raw = "".join(data).encode()
    scores = model.score(np.frombuffer(raw, np.uint8), np.cumsum([0, *[len(t.encode()) for t in data]]))
    assert scores[0] < 0.5 < scores[1] and 0 <= scores[2] < 0.5


def plain_model(texts, order=3, strength=32.0):
    """A backoff model held in one dictionary: the probability of a word after other words."""
    seen = Counter()
    for words in texts:
        seen.update(tuple(words[k : k + size]) for size in range(1, order + 1) for k in range(len(words) - size + 1))
    total, distinct = sum(n for g, n in seen.items() if len(g) == 1), sum(len(g) == 1 for g in seen)

    def probability(context, word):
        if not context:
            return (seen[word,] + 1) / (total + distinct + 1)
        return (seen[*context, word] + strength * probability(context[1:], word)) / (seen[context] + strength)

    return probability, {g[0] for g in seen if len(g) == 1}


def test_language_model_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 5000)  # many blocks and parts
    rare = prose(41, 12)  # stands in two of many texts
    texts = [*ODD, *[prose(40)] * 20, *[prose(k, 300) for k in range(50, 80)], rare, f"{prose(42)} {rare}", f"unseen {prose(40)} {rare} words"]
    words = [[*(t or "").lower().split(), None] for t in texts]
    probability, known = plain_model(words[:-1])
    for context in ((), (words[-1][1],), tuple(words[-1][1:3]), tuple(rare.split()[:2])):
        assert sum(probability(context, w) for w in [*known, "unseen"]) == pytest.approx(1)
    rows = {r.doc_id: r for r in language_model.score_texts(table(spark, texts), F.col("doc_id") < len(texts) - 1).collect()}
    assert len(rows) == len(texts) and rows[0].n_tokens == 1
    assert rows[len(texts) - 1].score > rows[len(texts) - 1].base_score
    for doc, text in enumerate(words):
        score = sum(np.log10(probability(tuple(text[max(0, k - 2) : k]), w)) for k, w in enumerate(text))
        assert rows[doc].score == pytest.approx(score) and rows[doc].n_tokens == len(text)


def test_confused_ngrams_leave_the_automaton_whole():
    texts = pa.RecordBatch.from_pydict({"id": [1, 2], "teaches": [True, False], "text": ["a b c a b d", "x y z a b"]})
    block = next(language_model.text_blocks(iter([texts]), 40))
    grams = language_model.Grams({c: block[c][0] for c in block.schema.names}, 3, 40)
    counts = [np.bincount(at[:7], minlength=len(key)) * (k < 2) for k, (at, key) in enumerate(zip(grams.at, grams.key, strict=True))]
    counts[2][:] = 9  # as if every hash stood for a frequent n-gram as well
    scores = language_model.Automaton(grams, counts, 20, 1.0).walk(grams.word, grams.place)
    assert np.isfinite(scores).all() and (scores < 0).all()
