"""The Merkle manifest against a plain recursive version. All rows are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from wakeline.llm import merkle

DOCS = "doc_id long, name string, text string, tree string, number int"


def plain_digest(*values):
    return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values).encode()).hexdigest()


def plain_tree(digests):
    """(root, proofs): each proof a list of (left, right) texts from the leaf upwards."""
    proofs, paths = [[] for _ in digests], [[n] for n in range(len(digests))]
    while len(digests) > 1:
        runs = [digests[n:n + 8] for n in range(0, len(digests), 8)]
        for run, start in zip(runs, range(0, len(digests), 8)):
            for n in range(len(run)):
                for leaf in paths[start + n]:
                    proofs[leaf].append(("".join(run[:n]), "".join(run[n + 1:])))
        paths = [sum(paths[n:n + 8], []) for n in range(0, len(paths), 8)]
        digests = [sha256("".join(run).encode()).hexdigest() for run in runs]
    return digests[0], proofs


def plain_manifest(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0)):
        groups.setdefault(row[1], []).append(row)
    trees = [plain_tree([plain_digest(*r[:3]) for r in rows]) for rows in groups.values()]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    want = []
    for rows, (subroot, proofs), top in zip(groups.values(), trees, tops):
        for row, proof in zip(rows, proofs):
            folded = plain_digest(row[0], row[1], row[2] and row[2].lower())
            for left, right in proof + top:
                folded = sha256((left + folded + right).encode()).hexdigest()
            together = sha256("".join(a + b for a, b in proof + top).encode()).hexdigest()
            want.append((row[0], plain_digest(*row[:3]), subroot, root, together, folded, folded == root))
    return want


def check(spark, rows, levels=merkle.BLOCK_LEVELS):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], DOCS).repartition(5)
    docs = docs.withColumns({"recorded": merkle.row_digest("doc_id", "name", "text"),
                             "found": merkle.row_digest("doc_id", "name", F.lower("text"))})
    got = merkle.check_manifest(docs, "doc_id", "name", "recorded", "found", levels)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    return sorted(map(tuple, got.collect()), key=str)


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_manifest_equals_plain_trees(spark, levels):
    """Small blocks take many rounds of the sweep, as large tables do."""
    names = ["en"] * 300 + ["é", "z", None, ""] + [f"n{n}" for n in range(12)] * 9
    rows = [(n * 7 % 1009, name, "Word é " * (n % 5) if n % 3 else "low") for n, name in enumerate(names)]
    rows += [(None, "en", None), (2 ** 60 + 1, "en", "Long" * 20_000), (2000, None, None)]
    assert check(spark, rows, levels) == sorted(plain_manifest(rows), key=str)


def test_one_row_equal_rows_and_no_rows(spark):
    assert check(spark, [(1, None, "a")]) == plain_manifest([(1, None, "a")])
    twice = [(1, "x", "Same"), (1, "x", "Same")]
    assert check(spark, twice) == sorted(plain_manifest(twice), key=str)
    assert check(spark, []) == []
