"""Brute-force reference implementation of Merkle manifests."""

import hashlib
from itertools import groupby


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def hash_leaf(row):
    """Return the leaf digest of a ``(doc_id, text, lang, source, n_chars)`` row."""
    doc_id, text, lang, source, n_chars = row
    fields = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def fold(digest, proof):
    for left_siblings, right_siblings in proof:
        digest = sha256_hex(left_siblings + digest + right_siblings)
    return digest


def build_tree(nodes, arity):
    """Return the Merkle root and the inclusion proof for each leaf."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for position, proof in zip(positions, proofs):
            start = position - position % arity
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            sha256_hex("".join(nodes[start : start + arity]))
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def entries(rows, arity=3):
    """Return the manifest entry ``(row, subroot, root, proof)`` for each row."""
    rows = sorted(
        rows,
        key=lambda r: (
            r[3] is not None,
            (r[3] or "").encode(),
            r[0] is not None,
            r[0],
            hash_leaf(r),
        ),
    )
    source_groups = [list(group) for _, group in groupby(rows, lambda row: row[3])]
    subtrees = [
        build_tree([hash_leaf(row) for row in group], arity) for group in source_groups
    ]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (row, subroot, root, tuple(proof + subroot_proof))
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]
