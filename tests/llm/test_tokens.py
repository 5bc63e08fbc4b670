"""Token encoding, decoding and alignment against the tokenizers' own libraries and a plain version."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import alignment, bpe

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY, PIECES = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id long, text string, tokens string, block string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of parts that tokenizers treat in special ways, with empty and repeated ones."""
    parts = ["a", "the", " the", "'s", "ll'", " ", "  ", "\n", "\t", "é", "日本", "1", "23", "<|endoftext|>", "<s>", "\x1c", "\xa0", "🙂", "é"]
    drawn = random.Random(5)
    mixed = ["".join(drawn.choices(parts, k=drawn.randrange(40))) for _ in range(300)]
    return [None, "", " ", "\0", "x" * 30_000, "once again", "once again", "▁ mark", *mixed]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "other", "column") for k, t in enumerate(texts)], SCHEMA)


def test_ids_equal_the_library_and_decode_to_the_text(docs, texts):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(VOCABULARY)
    encoded = docs.select("doc_id", bpe.encode("text", VOCABULARY).alias("ids"))
    for row in encoded.withColumn("back", bpe.decode("ids", VOCABULARY)).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == known.encode(text, add_special_tokens=False).ids
        assert row.back == text


def test_decoding_joins_bytes_before_reading_characters(spark):
    pairs = bpe.pairs_of(VOCABULARY)
    halves = [pairs.first[b] for b in "é".encode()]
    rows = [(np.array(ids, dtype="<u4").tobytes(),) for ids in (halves, halves[:1])] + [(None,)]
    found = spark.createDataFrame(rows, "ids binary").select(bpe.decode("ids", VOCABULARY).alias("text")).collect()
    assert [r.text for r in found] == ["é", "�", ""]


def plain_alignment(cuts, text):
    """Groups and links of one text by comparing all tokens' byte ranges."""
    ranges = []
    for ids, width in zip(cuts.cut(text or ""), (cuts.width_a, cuts.width_b)):
        ends = np.cumsum(width[ids]).tolist()
        ranges.append(list(zip([0, *ends], ends, ids.tolist())))
    a, b = ranges
    groups, start = [], 0
    for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
        inside = [",".join(str(i) for s, e, i in cut if start <= s and e <= end) for cut in (a, b)]
        groups.append("|".join(inside))
        start = end
    return ";".join(groups), [(i, j) for s, e, i in a for t, u, j in b if s < u and t < e]


def test_alignment_equals_comparing_all_ranges(spark, docs, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "SLICE_BYTES", 400)  # several blocks
    short = docs.where("length(text) < 1000 OR text IS NULL")
    alignment.align_texts(short, VOCABULARY, PIECES).write.parquet(f"{tmp_path}/aligned")
    cuts = alignment.cuts_of(VOCABULARY, PIECES)
    found = alignment.count_links(spark.read.parquet(f"{tmp_path}/aligned"), len(cuts.width_b)).collect()
    plain = {k: plain_alignment(cuts, t) for k, t in enumerate(texts) if len(t or "") < 1000}
    counts = Counter(pair for _, links in plain.values() for pair in set(links))
    best = {}
    for (a, _), count in counts.items():
        best[a] = max(count, best.get(a, 0))
    assert len(found) == len(plain)
    for row in found:
        groups, links = plain[row.doc_id]
        assert (row.groups, row.n_links, row.n_groups) == (groups, len(links), len(groups.split(";")) if groups else 0)
        assert row.count_sum == sum(counts[p] for p in links)
        assert row.n_best == sum(counts[p] == best[p[0]] for p in links)


def test_aligned_ids_are_those_of_the_libraries(docs, texts):
    import sentencepiece
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(VOCABULARY)
    known.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for row in alignment.align_texts(docs, VOCABULARY, PIECES).where("n_a > 0").collect():
        groups = [g.split("|") for g in row.groups.split(";")]
        first, second = (",".join(g[k] for g in groups) for k in (0, 1))
        assert first == ",".join(map(str, known.encode(f" {texts[row.doc_id]}", add_special_tokens=False).ids))
        assert second == ",".join(map(str, pieces.encode(texts[row.doc_id])))


def test_empty_tables_give_empty_results(docs, tmp_path):
    none = docs.where(F.lit(False))
    assert none.select(bpe.decode(bpe.encode("text", VOCABULARY), VOCABULARY)).count() == 0
    assert alignment.count_links(alignment.align_texts(none, VOCABULARY, PIECES), 10).count() == 0
