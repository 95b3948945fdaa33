"""Language-model scores, packing, archives and the pipeline."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ordertide.llm import lm_score, packing, warc
from ordertide.llm.words import ALPHANUMERIC, hash_words

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_scores_tell_order_from_disorder(spark):
    """Held-out sentences of a small made-up grammar beat their shuffled words."""
    rng = random.Random(3)
    parts = [["the", "a", "this"], ["old", "red", "small"], ["dog", "cat", "bird"], ["sees", "likes", "finds"], ["every", "no", "some"], ["stone", "tree", "river"]]
    text = lambda: " ".join(rng.choice(p) for _ in range(40) for p in parts)
    shuffled = lambda t: " ".join(rng.sample(t.split(), len(t.split())))
    held = [text() for _ in range(20)]
    rows = [(i, text()) for i in range(300)] + [(1000 + i, t) for i, t in enumerate(held)] + [(2000 + i, shuffled(t)) for i, t in enumerate(held)] + [(5000, None), (5001, "")]
    got = {r.doc_id: r for r in lm_score.score(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert all(got[1000 + i].mean_log_likelihood > got[2000 + i].mean_log_likelihood + 0.5 for i in range(20))
    assert (got[5000].n_words, got[5001].log_likelihood, got[5000].mean_log_likelihood) == (0, 0.0, None)


def test_order_counts_for_words_beyond_the_most_frequent(spark):
    """Held-out sentences of a made-up grammar, only of its rarer words."""
    rng = random.Random(4)
    common, rare = ([[f"{kind}{part}x{i}" for i in range(n)] for part in range(6)] for kind, n in (("c", 20), ("r", 40)))
    text = lambda *kinds: " ".join(rng.choice(rng.choice(kinds)[part]) for _ in range(40) for part in range(6))
    held = [text(rare) for _ in range(20)]
    shuffled = [" ".join(rng.sample(t.split(), 240)) for t in held]
    rows = [(i, text(common, common, rare)) for i in range(400)] + [(1000 + i, t) for i, t in enumerate(held)] + [(2000 + i, t) for i, t in enumerate(shuffled)]
    got = {r.doc_id: r.mean_log_likelihood for r in lm_score.score(spark.createDataFrame(rows, "doc_id int, text string").repartition(4, "doc_id")).collect()}
    assert all(got[1000 + i] > got[2000 + i] + 0.5 for i in range(20))


def test_joined_counts_of_rare_words_give_the_same_scores(spark):
    rows = [(i, " ".join(f"w{i * j % 211}" for j in range(1, 60))) for i in range(40)] + [(3, "w3 rare"), (3, "w3 rare"), (None, "rare " * 9), (50, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    near, joined = (sorted(((r.doc_id or -1, r.n_words, round(r.log_likelihood, 6)) for r in lm_score.score(docs, common=c).collect())) for c in (1 << 16, 50))
    assert near == joined and len(near) == len(rows)


def test_shares_of_all_words_add_up_to_one_in_each_class(spark):
    words = [f"w{i}" for i in range(300)]
    docs = spark.createDataFrame([(" ".join(words) + " w1 w2 w2",)], "text string").select(F.col("text").cast("binary"))
    vocabulary, _ = lm_score.count_words(docs)
    texts = pa.array([" ".join(words).encode()])
    line, places, _ = lm_score._tokens(texts, vocabulary.frequent)
    shares = np.exp(vocabulary.shares[np.searchsorted(vocabulary.common, hash_words(texts, ALPHANUMERIC).hashes)])
    totals = np.bincount(line[places], shares)
    assert np.allclose(totals[totals > 0], 1) and (totals > 0).sum() > lm_score.FREQUENT


def test_scores_of_no_documents(no_docs):
    assert lm_score.score(no_docs).count() == 0


def test_token_ids_equal_the_tokenizers_own():
    plain = Tokenizer.from_file(TOKENIZER)
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = packing.Encoder(f.read())
    for text in ["", " ", "a  b", " lead", "trail ", "x \n y\n\n z", "it's 12,5 % <|endoftext|> ok", "é ü 漢字 　   z", "tab\t tab", "\n a"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_hilbert_neighbours_are_one_step_apart():
    side = 2**packing.BITS
    points = np.stack(np.meshgrid(*[np.arange(4)] * packing.DIMENSIONS, indexing="ij"), -1).reshape(-1, packing.DIMENSIONS)
    order = points[np.argsort(packing.hilbert(points))]
    assert len(set(packing.hilbert(points).tolist())) == len(points) and points.max() < side
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


def test_pieces_hold_every_token_once(docs, texts, no_docs):
    pieces = packing.pack(docs, TOKENIZER, length=64, with_ids=True).collect()
    sequences: dict[int, list] = {}
    for p in pieces:
        assert p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for s in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(s))])
        assert [o for o, _ in sorted(s)] == ends[:-1].tolist() and ends[-1] <= 64
    assert sum(p.start == 0 for p in pieces) == len(texts)
    assert sum(p.length for p in pieces) == sum(p.doc_tokens for p in pieces if p.start == 0)
    assert packing.pack(no_docs, TOKENIZER).count() == 0


@pytest.fixture(scope="module")
def archive(spark):
    same = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 1200
    rows = [(1, "http://a/\n1", same), (2, None, same), (3, "http://c/", "short"), (4, "http://d/", "short"), (5, "http://e/", None), (None, "http://f/", same)]
    return rows, warc.archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"))


def test_archives_give_back_what_was_written(spark, archive):
    rows, path = archive
    records = warc.read_warc(spark, path).withColumns({"page": warc.page_number("record_id"), "to": warc.page_number("refers_to")}).collect()
    got = {r.page: r for r in records}
    assert {i: (got[i].record_type, got[i].to) for i in got} == {1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None), None: ("revisit", 2)}
    assert all(bytes(got[i].payload).decode() == (html or "") for i, _, html in rows if got[i].record_type == "response")
    assert got[1].payload_bytes == len(rows[0][2].encode()) and got[1].payload_digest == got[2].payload_digest


def test_archive_filters_reach_the_reader(spark, archive):
    reader = warc.WarcReader({"path": archive[1]})
    from pyspark.sql.datasource import EqualTo, GreaterThan

    assert list(reader.pushFilters([EqualTo(("record_type",), "revisit"), GreaterThan(("payload_bytes",), 3)])) == [GreaterThan(("payload_bytes",), 3)]
    assert sum(b.num_rows for p in reader.partitions() for b in reader.read(p)) == 2
    assert warc.read_warc(spark, archive[1], payload=False).filter("record_type = 'response' AND payload IS NULL").count() == 4


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs, tmp_path):
    spark.createDataFrame([(1, "quick brown fox jumps over a lazy dog while seven wizards")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    out = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.written(stage(spark, out, str(tmp_path)), "stage")
        assert out.columns == docs.columns
    left = {r.doc_id for r in out.collect()}
    assert 5 in left and not left & {1, 2, 3, None, 6, 7, 8} and len(left) == 13
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == left


def test_an_empty_archive(spark):
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.read_warc(spark, warc.archive(none)).count() == 0
