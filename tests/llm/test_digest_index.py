"""Exact duplicates against a count by hand. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from velotide.llm import queries
from velotide.llm.digest_index import DigestIndex, drop_duplicates, mark_duplicates

TEXTS = "doc_id long, text string"
ODD = [(1, None), (2, ""), (3, "é\u0000 "), (4, "é"), (5, "long " * 200_000), (6, "long " * 200_000), (6, "same id"),
       (None, "alone"), (None, "é"), (7, "twice"), (7, "twice")]


def _marked(frame):
    return sorted(((r.key, r.keep, r["copies"], r.kept, r.digest.hex()) for r, in frame.collect()), key=str)


def _by_hand(rows):
    texts = [(key, text or "") for key, text in rows]
    copies = Counter(text for _, text in texts)
    keep = {text: max((k for k, t in texts if t == text and k is not None), default=None) for text in copies}
    out, stays = [], set()
    for key, text in texts:
        kept = key == keep[text] and text not in stays
        stays |= {text} if kept else set()
        out.append((key, keep[text], copies[text], kept, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


def test_copies_equal_a_count_by_hand(spark, scratch_dir):
    rng = random.Random(3)
    rows = ODD + [(100 + i, rng.choice(["hot", "hot", f"text {rng.randrange(900)}"])) for i in range(3000)]
    found = mark_duplicates(spark.createDataFrame(rows, TEXTS).repartition(5), DigestIndex(spark, scratch_dir + "/a"), "one")
    assert _marked(found) == _by_hand(rows)


def test_later_batches_meet_earlier_ones_and_a_repeated_batch_changes_nothing(spark, scratch_dir):
    index = DigestIndex(spark, scratch_dir + "/b")
    first = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], TEXTS)
    second = spark.createDataFrame([(2, "a"), (9, "b"), (5, "c"), (4, "c")], TEXTS)
    for _ in range(2):
        assert sorted(drop_duplicates(first, index, "first").collect()) == [(2, "a"), (3, "b")]
    for _ in range(2):
        # Found again from its folder, as a new session would.
        spark.sql(f"drop table {index.name}")
        assert drop_duplicates(second, index, "second").collect() == [(5, "c")]
    assert spark.table(index.name).count() == 3
    dropped = {r.key: r.keep for r, in mark_duplicates(second, index, "third").collect()}
    assert dropped == {2: 2, 9: 3, 5: 5, 4: 5}


def test_empty_tables_and_clashing_names(spark, scratch_dir):
    odd = spark.createDataFrame([(1, "a", 5, 6, 7), (2, "a", 5, 6, 7)],
                                "key long, digest string, row int, `keep.row` int, duplicate int")
    kept = drop_duplicates(odd, DigestIndex(spark, scratch_dir + "/c"), "one", "key", "digest")
    assert kept.columns == odd.columns and kept.collect() == [(2, "a", 5, 6, 7)]
    assert drop_duplicates(odd.limit(0), DigestIndex(spark, scratch_dir + "/d"), "one", "key", "digest").count() == 0


def test_stored_documents_keep_their_last_copy(spark, small):
    found = queries.document_copies(spark, small)
    assert dict(found.dtypes) == {"doc_id": "bigint", "keep_id": "bigint", "group_size": "bigint", "kept": "boolean",
                                  "text_sha256": "string"}
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in found.collect()), key=str) == _by_hand(rows)
