"""Manifests against a plain recursive tree, on made-up rows."""

import hashlib

from pyspark.sql import functions as F

from tessera.llm import merkle_manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes):
    return nodes[0] if len(nodes) == 1 else root_of([sha(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)])


def test_roots_and_proofs_match_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "WINDOW_RUNS", 2)
    sizes = {None: 1, "": 8, "a": 9, "z": 150, "é": 2}
    rows = [(tree, (k * 37) % 151, sha(str(tree), str(k)), "kept") for tree, n in sizes.items() for k in range(n)]
    rows += [("é", None, sha("null id"), "kept"), ("é", 0, sha("repeated id"), "kept"), ("é", 0, rows[-1][2], "kept")]
    leaves = spark.createDataFrame(rows, "tree string, id long, leaf string, row string").repartition(5)
    found = merkle_manifest.merkle_manifest(leaves).withColumn("folded", merkle_manifest.fold("leaf", "proof"))
    found = found.collect()
    trees = {t: root_of([r[2] for r in sorted((r for r in rows if r[0] == t),
                                              key=lambda r: (r[1] is not None, r[1] or 0, r[2]))]) for t in sizes}
    root = root_of([trees[t] for t in sizes])
    assert len(found) == len(rows)
    for r in found:
        assert (r.subroot, r.root, r.folded, r.row) == (trees[r.tree], root, root, "kept")
    assert {len(r.proof) for r in found if r.tree == "z"} == {4}
    assert merkle_manifest.merkle_manifest(leaves.limit(0)).count() == 0


def test_a_single_row_is_its_own_root(spark):
    leaves = spark.createDataFrame([("a", 1, sha("x"))], "tree string, id long, leaf string")
    found = merkle_manifest.merkle_manifest(leaves).first()
    assert (found.subroot, found.root, found.proof) == (sha("x"), sha("x"), [])


def test_row_digests_tell_null_from_text_and_see_where_values_end(spark):
    rows = spark.createDataFrame([(None, "a"), ("-", "a"), ("1:a", ""), ("", "1:a"), ("é", "x" * 3_000_000)],
                                 "a string, b string")
    found = [r[0] for r in rows.select(merkle_manifest.row_digest(F.col("a"), F.col("b"))).collect()]
    assert found[0] == sha("-1:a") and found[4] == sha("2:é3000000:", "x" * 3_000_000)
    assert len(set(found)) == 5
