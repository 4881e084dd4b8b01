"""The hash manifest against a plain version, with groups of 1 to 300 rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from casoflow.llm.manifest import folded_root, hash_manifest, proof_hash, row_hash


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """The top of a plain tree, and the siblings of each leaf, level by level."""
    siblings, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for k, place in enumerate(at):
            run = leaves[place // 16 * 16 :][:16]
            siblings[k].append(("".join(run[: place % 16]), "".join(run[place % 16 + 1 :])))
            at[k] = place // 16
        leaves = [_hash(*leaves[k : k + 16]) for k in range(0, len(leaves), 16)]
    return leaves[0], siblings


def test_manifest_equals_plain_trees(spark):
    # Made-up rows: a group without a name, one with a single row, and one with most rows.
    sizes = {None: 17, "a": 1, "z": 300, "é": 16}
    rows = [(1000 * g + k, name, None if k % 7 == 3 else f"Text {k}\n") for g, (name, n) in enumerate(sizes.items()) for k in range(n)]
    df = spark.createDataFrame(rows, "id long, part string, text string").repartition(5)
    hashed = df.select("id", "part", row_hash(["id", "part", "text"]).alias("leaf"), F.lit("x").alias("root"))
    manifest = hash_manifest(hashed, "part", "id")
    assert manifest.columns == ["id", "part", "leaf", "subroot", "root", "siblings"]
    found = manifest.withColumns({"proof": proof_hash(F.col("siblings")), "folded": folded_root(F.col("leaf"), F.col("siblings"))})
    found = {r["id"]: r for r in found.collect()}

    def told(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    leaves = {name: [(r[0], _hash(*map(told, r))) for r in rows if r[1] == name] for name in sizes}
    trees = {name: _tree([h for _, h in of]) for name, of in leaves.items()}
    root, upper = _tree([top for top, _ in trees.values()])
    assert len(found) == len(rows)
    for (name, of), above in zip(leaves.items(), upper):
        for (row_id, leaf), below in zip(of, trees[name][1]):
            row = found[row_id]
            assert (row["leaf"], row["subroot"], row["root"], row["folded"]) == (leaf, trees[name][0], root, root)
            assert [tuple(s) for s in row["siblings"]] == below + above
            assert row["proof"] == _hash(*[a + b for a, b in below + above])


def test_a_changed_row_gives_another_root(spark):
    df = spark.createDataFrame([(k, "s", f"text {k}") for k in range(40)], "id long, part string, text string")
    manifest = hash_manifest(df.select("*", row_hash(["id", "text"]).alias("leaf")), "part", "id")
    changed = row_hash([F.col("id"), F.when(F.col("id") == 5, F.lit("other")).otherwise(F.col("text"))])
    wrong = manifest.where(folded_root(changed, F.col("siblings")) != F.col("root")).collect()
    assert [r["id"] for r in wrong] == [5]


def test_repeated_rows_one_row_and_no_rows(spark):
    def of(rows):
        df = spark.createDataFrame(rows, "id long, part string, text string")
        return hash_manifest(df.select("*", row_hash(["id", "part", "text"]).alias("leaf")), "part", "id").collect()

    assert of([]) == []
    (alone,) = of([(1, None, None)])
    assert alone["leaf"] == alone["subroot"] == alone["root"] == _hash("1:1", "-", "-") and alone["siblings"] == []
    repeated = [(1, "a", "x"), (1, "a", "y"), (1, "a", "x"), (None, "a", "x")]
    assert {r["root"] for r in of(repeated)} == {r["root"] for r in of(repeated[::-1])}
    assert len(of(repeated)) == 4
