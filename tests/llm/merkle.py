"""In-memory reference implementation that builds the Merkle manifest bottom-up."""

import hashlib
from itertools import groupby


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    values = doc_id, source, lang, n_chars, text
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def _build_tree(level: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root of the digests and an inclusion proof for each."""
    proofs, positions = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % 8
            proof.append(
                (
                    "".join(level[start:position]),
                    "".join(level[position + 1 : start + 8]),
                )
            )
        level, positions = [
            digest(*level[i : i + 8]) for i in range(0, len(level), 8)
        ], [i // 8 for i in positions]
    return level[0], proofs


def build_expected_manifest(rows: list[tuple]) -> tuple[str, list[tuple]]:
    """Return the Merkle root and a (doc_id, leaf, subroot, proof) tuple for each row, in leaf order."""
    sorted_rows = sorted(
        rows,
        key=lambda r: (
            r[2] is not None,
            (r[2] or "").encode(),
            r[0] is not None,
            r[0],
            leaf_of(r),
        ),
    )
    groups = [
        list(group_rows) for _, group_rows in groupby(sorted_rows, lambda row: row[2])
    ]
    trees = [_build_tree(list(map(leaf_of, group_rows))) for group_rows in groups]
    root, subroot_proofs = _build_tree([subroot for subroot, _ in trees])
    return root, [
        (row[0], leaf_of(row), subroot, proof + subroot_proof)
        for group_rows, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, proof in zip(group_rows, proofs)
    ]


def compute_root_from_proof(leaf: str, proof: list[tuple[str, str]]) -> str:
    for left_siblings, right_siblings in proof:
        leaf = digest(left_siblings, leaf, right_siblings)
    return leaf
