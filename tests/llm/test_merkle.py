"""The hash tree manifest against a plain recursive one."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marquee.llm.merkle import record_digest, verified_records


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root of some leaves, and each one's siblings on the way."""
    nodes, places, siblings = leaves, list(range(len(leaves))), ["" for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        siblings = [own + "".join(x for j, x in enumerate(runs[at // 3]) if j != at % 3) for own, at in zip(siblings, places)]
        nodes, places = [digest("".join(run)) for run in runs], [at // 3 for at in places]
    return nodes[0], siblings


@pytest.mark.parametrize("levels", [1, 9])
def test_manifest_and_checks_equal_a_plain_tree(spark, odd_documents, levels):
    many = spark.range(100, 147).selectExpr("id doc_id", "'made up ' || id text", "'en' lang", "if(id % 5 = 0, 'é', 'a') source", "1 size")
    docs = odd_documents.union(many).withColumn("leaf", record_digest("doc_id", "source", "text")).withColumn(
        "claimed", F.when(F.col("doc_id") % 4 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    groups = defaultdict(list)
    for row in docs.collect():
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.source, row.text)]
        assert row.leaf == digest("".join(fields))
        groups[row.source].append((row.doc_id is not None, row.doc_id or 0, row.leaf, row.claimed))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: plain_tree([leaf for _, _, leaf, _ in sorted(groups[name])]) for name in names}
    root, above = plain_tree([trees[name][0] for name in names])
    expected = [(i if known else None, leaf, trees[name][0], root, digest(own + top), leaf == claimed)
                for name, top in zip(names, above) for (known, i, leaf, claimed), own in zip(sorted(groups[name]), trees[name][1])]
    found = verified_records(docs, levels=levels).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found), key=repr) == sorted(expected, key=repr)
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_a_record_alone_is_the_root_and_no_records_give_no_rows(spark):
    one = spark.createDataFrame([(None, None, "x", "y")], "doc_id long, source string, leaf string, claimed string")
    (row,) = verified_records(one).collect()
    assert tuple(row) == (None, "x", "x", "x", digest(""), "y", False)
    assert verified_records(one.limit(0)).count() == 0
