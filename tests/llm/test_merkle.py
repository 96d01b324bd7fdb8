"""Test Merkle manifests and proofs against in-memory reference trees. Texts are synthetic and deliberately altered."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spatecast.llm import merkle, queries
from tests.llm import plain_merkle
from tests.llm.corpora import EDGE_CASE_TEXTS, make_random_text

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def make_corpus(**sizes: int) -> list[dict]:
    langs = [
        {"null": None, "empty": ""}.get(lang, lang)
        for lang, size in sizes.items()
        for _ in range(size)
    ]
    doc_ids = random.Random(0).sample(range(-50, 10**12), len(langs))
    texts = [*EDGE_CASE_TEXTS, make_random_text(0, 400)]
    return [
        dict(
            doc_id=doc_id,
            source=[None, "é"][i % 2],
            lang=lang,
            n_chars=i % 5 or None,
            text=texts[i % 11],
        )
        for i, (doc_id, lang) in enumerate(zip(doc_ids, langs))
    ]


@pytest.mark.parametrize(
    "sizes",
    [dict(en=2500, Zulu=1024, é=3, null=2, empty=1), dict(en=1)],
    ids=["many", "one"],
)
def test_audit_digests_match_reference_and_detect_modified_rows(spark, sizes):
    rows = make_corpus(**sizes)
    copies = [row | {"n_chars": 9} if row["doc_id"] % 7 == 0 else row for row in rows]
    result_df = queries.audit_digests(
        *(spark.createDataFrame(table, SCHEMA) for table in (rows, copies))
    )
    assert sorted(result_df.collect()) == plain_merkle.reference_audit_rows(
        rows, copies
    )


def test_multiproofs_from_saved_manifest_omit_derivable_nodes(spark, tmp_path):
    rows = make_corpus(de=8, en=37, **{f"x{i}": 1 for i in range(9)})
    merkle.build_manifest(spark.createDataFrame(rows, SCHEMA), block_levels=2).save(
        str(tmp_path)
    )
    manifest = merkle.Manifest.load(spark, str(tmp_path))

    nearby_leaves_df = manifest.leaves.filter("tree = 0 AND position IN (0, 1, 3, 6)")
    proof_nodes = (
        merkle.build_multiproofs(manifest, nearby_leaves_df)
        .select("tree", "level", "index")
        .collect()
    )
    assert sorted(proof_nodes) == [
        *((merkle.TOP_TREE, level, 1) for level in range(4)),
        (0, 0, 2),
        (0, 0, 7),
        (0, 1, 2),
    ]

    colliding_columns = dict.fromkeys(["block", "proof", "a.b"], F.lit("own"))
    requested_df = manifest.leaves.filter("position % 3 = 0").withColumns(
        colliding_columns
    )
    proofs_df = merkle.with_proofs(manifest, requested_df, block_levels=3)
    digests = proofs_df.select(
        "doc_id",
        "leaf",
        "subroot",
        merkle.folded_root("leaf", "proof"),
        "proof.sibling",
    ).collect()
    expected = {row[:5] for row in plain_merkle.reference_audit_rows(rows, rows)}
    assert (
        len(digests) == 25
        and {(*row[:4], plain_merkle.digest(*row.sibling)) for row in digests}
        < expected
    )
    assert proofs_df.select("block", "`a.b`").distinct().collect() == [("own", "own")]


def test_handles_edge_case_rows_and_empty_input(spark):
    def make_docs_df(*rows: tuple):
        docs_df = spark.createDataFrame(
            [(doc_id, "s", "en", 1, text) for doc_id, text in rows], SCHEMA
        )
        return docs_df.withColumns(
            dict.fromkeys(["leaf", "group", "tree", "key", "with.dot"], F.lit("own"))
        )

    long_text = make_random_text(1, 40_000)
    unchanged_rows = [(None, "no id"), (1, "twice"), (1, "twice"), (1, "same id")]
    manifest = merkle.build_manifest(
        make_docs_df(*unchanged_rows, (2, None), (3, "lost"), (4, long_text))
    )
    copy_df = make_docs_df(
        *unchanged_rows[::-1], (2, ""), (4, f"{long_text}."), (5, "added")
    )
    audit_rows = merkle.verify_dataset(manifest, copy_df).orderBy("position").collect()
    assert manifest.root == plain_merkle.tree([row.leaf for row in audit_rows])[0]
    assert [row.doc_id for row in audit_rows] == [
        None,
        1,
        1,
        1,
        2,
        3,
        4,
    ] and audit_rows[5].folded_root is None
    assert [row.verified for row in audit_rows] == [True] * 4 + [False] * 3
    assert Counter(
        row.doc_id for row in merkle.find_unlisted_rows(manifest, copy_df).collect()
    ) == Counter([2, 4, 5])

    empty_manifest = merkle.build_manifest(make_docs_df())
    assert (
        empty_manifest.root is None
        and merkle.verify_dataset(empty_manifest, copy_df).collect() == []
    )
