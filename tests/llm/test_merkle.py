"""The dataset manifest against a plain tree of hashes in Python."""

import collections
import hashlib
import zlib

from zscorer.llm import queries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes):
    """The last node, and for each first node what lies before and after its ancestors."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for i in range(len(nodes)):
            for first in below[i]:
                run = runs[i // 16]
                paths[first].append(("".join(run[: i % 16]), "".join(run[i % 16 + 1 :])))
        below = [sum(below[i : i + 16], []) for i in range(0, len(nodes), 16)]
        nodes = [sha("".join(run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    groups = collections.defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0], leaf(*row), row))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted(groups[s], key=lambda m: m[:2]) for s in order]
    trees = [tree([m[1] for m in own]) for own in members]
    root, above = tree([t[0] for t in trees])
    out = []
    for own, (subroot, paths), upper in zip(members, trees, above):
        for (doc_id, hashed, row), path in zip(own, paths):
            text = row[4]
            if text and zlib.crc32(str(doc_id).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf(*row[:4], text)
            for before, after in path + upper:
                folded = sha(before + folded + after)
            proof = sha("".join(a + b for a, b in path + upper))
            out.append((doc_id, hashed, subroot, root, proof, folded, folded == root))
    return out


def test_manifest_equals_a_plain_tree(spark, scratch):
    # 600 rows of one source need three levels; 20 sources need two above them.
    rows = [(i, "big", "en", i, f"Text {i} é") for i in range(0, 1200, 2)]
    rows += [(i, f"s{i % 17}", None, None, "A" * (i % 5)) for i in range(1, 60, 2)]
    rows += [(5000, None, "en", 1, None), (5001, "", "en", 1, ""), (5002, "é", "en", 9, "Long " * 50_000)]
    rows += [(5003, "twice", "en", 1, "B"), (5003, "twice", "en", 1, "B"), (5003, "twice", "en", 1, "A")]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    df.selectExpr("*", "1 as tree", "2 as node", "3 as `member`").write.parquet(f"{scratch}/documents.parquet")
    got = [tuple(r) for r in queries.row_manifest(spark, scratch).collect()]
    assert sorted(got) == sorted(expected(rows))
    assert 0 < sum(not r[-1] for r in got) < len(got) / 4


def test_manifest_of_an_empty_table(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    empty.write.parquet(f"{scratch}/documents.parquet")
    assert queries.row_manifest(spark, scratch).count() == 0
