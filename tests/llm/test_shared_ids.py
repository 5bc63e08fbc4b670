"""Rows that share an id, and the stages of the corpus pipeline on small made-up documents."""

import numpy as np
import pytest
from test_corpus import prose

import corpus_pipeline
from tidewater.llm import repeats, similarity, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(k, t, "en", "removed", None if t is None else len(t)) for k, t in rows], SCHEMA)


@pytest.mark.parametrize("cut", [repeats.remove_repeated_lines, repeats.remove_repeated_sentences])
def test_texts_under_one_id_are_cut_each_for_itself(spark, cut):
    shared, alone = prose(900), prose(901)
    rows = [(1, shared), (2, f"{prose(902)}\n{shared}"), (2, alone), (2, None), (2, alone), (None, shared)]
    found = sorted((r.doc_id or 0, (r.text or "").strip()) for r in cut(documents(spark, rows)).collect())
    assert found == sorted([(0, shared), (1, shared), (2, ""), (2, alone), (2, alone), (2, prose(902))])


def test_line_stage_keeps_columns_and_drops_emptied_documents(spark):
    shared = prose(910)
    rows = [(1, shared), (2, f"\t\n{shared}\n \r"), (3, f"{shared}\nmore"), (4, None), (5, "\n")]
    frame = documents(spark, rows).withColumnRenamed("source", "removed")
    found = corpus_pipeline.drop_repeated_lines(spark, frame, "")
    assert found.columns == frame.columns
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, shared, "en", "removed", len(shared)), (3, "more", "en", "removed", 4), (4, None, "en", "removed", None), (5, "\n", "en", "removed", 1),
    ]


def test_near_duplicate_and_leak_stages_keep_the_right_documents(spark, tmp_path):
    words = prose(920, 100).split()
    near = " ".join([*words[:99], "other"])
    item = prose(921, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    frame = documents(spark, [(5, " ".join(words)), (6, near), (7, near), (8, f"{prose(922)} {item}"), (9, None), (10, None)])
    kept = corpus_pipeline.keep_one_of_similar(spark, frame, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [5, 8, 9, 10]
    clean = corpus_pipeline.drop_benchmark_leaks(spark, frame, str(tmp_path))
    assert sorted(r.doc_id for r in clean.collect()) == [5, 6, 7, 9, 10]


def test_toxic_documents_are_told_from_clean_ones_by_misspelt_words(spark):
    drawn = np.random.default_rng(1)
    insults = ["grubnak", "smordil", "vexhorn"]  # invented insults
    rows, labels = [], []
    for k in range(400):
        words = prose(1000 + k, 40).split()
        if k % 2:
            insult = insults[k % 3]
            at = drawn.integers(1, len(insult) - 1)
            words[drawn.integers(40)] = insult[:at] + insult[at] + insult[at:]
        rows.append((k, " ".join(words)))
        labels.append((k, k % 2))
    known = spark.createDataFrame([x for x in labels if x[0] % 5], "doc_id long, toxic int")
    odd = [(900, None), (901, ""), (902, " \n")]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(spark, rows + odd), known).collect()}
    held_out = [(scores[k] >= 0.5) == bool(toxic) for k, toxic in labels if k % 5 == 0]
    assert np.mean(held_out) > 0.9
    assert len({scores[k] for k, _ in odd}) == 1 and scores[900] < 0.5


@pytest.mark.parametrize("rows_sent", [0, 1_000_000])
def test_only_one_of_equal_texts_is_compared(spark, monkeypatch, rows_sent):
    compared, candidates = [], similarity.candidates

    def counted(sets, *others):
        compared.append(sets.count())
        return candidates(sets, *others)

    monkeypatch.setattr(similarity, "candidates", counted)
    monkeypatch.setattr(similarity, "BROADCAST_ROWS", rows_sent)
    words = prose(930, 100).split()
    near, alone = " ".join([*words[:99], "other"]), prose(931)
    rows = [(k, " ".join(words)) for k in range(20)] + [(k, near) for k in range(20, 40)] + [(40, alone), (41, None)]
    found = similarity.similar_documents(documents(spark, rows)).collect()
    assert compared == [3]
    assert {r.doc_id: r.component_id for r in found} == dict.fromkeys(range(40), 0) | {40: 40, 41: 41}
