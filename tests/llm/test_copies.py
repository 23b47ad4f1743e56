"""Near copies and document fingerprints against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from carelens.llm import components, imatch, simhash


def roots(nodes, links) -> dict:
    root = {node: node for node in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_paths_loops_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 50), (61, 60), (60, 61), (62, 60), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = roots([*range(41), 60, 61, 62], [(i, i + 1) for i in range(40)] + [(61, 60), (62, 60)])
    assert {row.node: row.root for row in found} == {n: r for n, r in expected.items() if n != r}


def test_close_pairs_are_all_found(spark):
    draw = random.Random(1)
    values = set()
    for _ in range(40):
        value = draw.getrandbits(64)
        values |= {value, *(value ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5))) for _ in range(6))}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {tuple(row) for row in pairs.collect()} == expected


def test_near_copies_of_odd_rows(odd_documents, odd_rows, no_documents):
    found = simhash.near_copies(odd_documents, shingle=3).collect()
    assert len(found) == len(odd_rows)
    group = {row.doc_id: row.component_id for row in found}
    assert group[1] == group[2] == group[3] == 1  # texts without words are one group
    assert group[0] == 0 and group[None] is None
    assert simhash.near_copies(no_documents).collect() == []


def test_following_document_is_the_next_lower_id(spark):
    ids = random.Random(6).sample(range(1000), 200)
    table = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(4)
    expected = dict(zip(sorted(ids, reverse=True), sorted(ids, reverse=True)[1:] + [max(ids)]))
    for buckets in (1, 7, 300):
        rows = imatch.with_following(table, "doc_id", ["text"], buckets).collect()
        assert {row.doc_id: row.next_text for row in rows} == {i: f"text {n}" for i, n in expected.items()}
        assert len(rows) == len(ids)


def test_fingerprints_stand_edits_and_tell_texts_apart(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("etaoinshr", k=7)) for _ in range(3000)]
    texts = [" ".join(draw.sample(words, 150)) for _ in range(60)]
    rows = [(t, " ".join(t.split()[:100] + o.split()[:50]), o) for t, o in zip(texts, texts[1:])]
    table = spark.createDataFrame(rows, "text string, edited string, other string")
    lexicon = imatch.build_lexicon(table, band=(0, 0.5))
    prints = table.select(*(imatch.fingerprint(F.col(c), lexicon).alias(c) for c in table.columns))
    near = prints.select(
        F.avg(imatch.likeness(F.col("text"), F.col("text"))).alias("same"),
        F.avg(imatch.likeness(F.col("text"), F.col("edited"))).alias("edited"),
        F.avg(imatch.likeness(F.col("text"), F.col("other"))).alias("other"),
    ).first()
    assert near.same == 1 and near.edited > 0.2 > 0.1 > near.other


def test_terms_of_a_much_copied_text_stay_telling(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(90)) for i in range(60)]
    table = spark.createDataFrame([(t,) for t in texts + texts[:1] * 40], "text string")
    lexicon = imatch.build_lexicon(table)
    edited = " ".join(texts[0].split()[:60] + texts[1].split()[:30])
    prints = [imatch.fingerprint(F.lit(t), lexicon) for t in (texts[0], edited, texts[2])]
    near, other = spark.range(1).select(imatch.likeness(*prints[:2]), imatch.likeness(*prints[::2])).first()
    assert near > 0.2 > 0.1 > other


def test_very_long_texts_stand_edits(spark):
    words = [f"w{i}" for i in range(60_000)]
    table = spark.createDataFrame([(" ".join(words[:45_000]), " ".join(words[:30_000] + words[45_000:]))], "text string, edited string")
    lexicon = imatch.build_lexicon(table, band=(0, 1))
    prints = table.select(*(imatch.fingerprint(F.col(c), lexicon).alias(c) for c in table.columns))
    assert prints.select(imatch.likeness(F.col("text"), F.col("edited"))).first()[0] > 0.2


def test_only_terms_of_the_lexicon_are_taken(spark):
    members, others = (" ".join(f"{kind}{i}" for i in range(20_000)) for kind in "mo")
    lexicon = imatch.build_lexicon(spark.createDataFrame([(members,)], "text string"), band=(0, 1))
    table = spark.createDataFrame([(members,), (others + " m5",)], "text string")
    sizes = table.select(imatch.fingerprint(F.col("text"), lexicon)[0][0]["size"]).collect()
    assert [row[0] for row in sizes] == [20_000, 1]


def test_texts_without_a_lexicon_term_are_told_apart(spark, no_documents):
    lexicon = imatch.build_lexicon(no_documents)
    one, other = (imatch.fingerprint(F.lit(t), lexicon) for t in ("red green", "blue yellow"))
    assert spark.range(1).select(imatch.likeness(one, other)).first()[0] == 0


def test_fingerprints_of_odd_rows(odd_documents, odd_rows, no_documents):
    lexicon = imatch.build_lexicon(odd_documents)
    prints = odd_documents.select("doc_id", imatch.as_text(imatch.fingerprint(F.col("text"), lexicon)).alias("p"))
    found = {}
    for row in prints.collect():
        assert found.setdefault(row.doc_id, row.p) == row.p
    assert found[1] == found[2] == found[3]
    assert not any(imatch.build_lexicon(no_documents))
    assert imatch.with_following(no_documents, "doc_id", ["text"], 4).collect() == []
    assert imatch.with_following(odd_documents, "doc_id", ["text"], 4).count() == len(odd_rows)
