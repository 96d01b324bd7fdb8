"""Reference implementation of the Merkle manifest that builds every tree level in memory."""

from hashlib import sha256

from spatecast.llm.merkle import FIELDS


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row: dict) -> str:
    return digest(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in FIELDS
        )
    )


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each node's proof path, as one (left, right) sibling pair per level."""
    paths, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_index, path in enumerate(paths):
            i = leaf_index >> level
            path.append(
                (nodes[i - 1], "") if i % 2 else ("", "".join(nodes[i + 1 : i + 2]))
            )
        nodes, level = [
            digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], paths


def reference_audit_rows(rows: list[dict], copies: list[dict]) -> list[tuple]:
    """Return (id, leaf, subroot, root, proof digest, root recomputed from the copy, verified) per row, sorted by id."""
    langs = sorted(
        {row["lang"] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    groups = [
        sorted((row["doc_id"], leaf(row)) for row in rows if row["lang"] == lang)
        for lang in langs
    ]
    trees = [tree([leaf_hash for _, leaf_hash in group]) for group in groups]
    root, top_paths = tree([subroot for subroot, _ in trees])
    copy_leaves = {copy["doc_id"]: leaf(copy) for copy in copies}
    audit_rows = []
    for group, (subroot, paths), top_path in zip(groups, trees, top_paths):
        for (doc_id, leaf_hash), path in zip(group, paths):
            computed_hash = copy_leaves[doc_id]
            for left, right in path + top_path:
                computed_hash = digest(left, computed_hash, right)
            proof_digest = digest(*(left + right for left, right in path + top_path))
            audit_rows.append(
                (
                    doc_id,
                    leaf_hash,
                    subroot,
                    root,
                    proof_digest,
                    computed_hash,
                    computed_hash == root,
                )
            )
    return sorted(audit_rows)
