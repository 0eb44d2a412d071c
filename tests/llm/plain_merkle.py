"""Pure-Python reference implementation of the Merkle manifest, built level by level."""

from hashlib import sha256


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def hash_leaf(*values):
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_tree(nodes, fan_out):
    """Return the Merkle root of the given digests and an inclusion proof for each."""
    proofs, indices = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        chunks = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, (chunk_index, offset) in zip(
            proofs, (divmod(index, fan_out) for index in indices)
        ):
            proof.append(
                (
                    "".join(chunks[chunk_index][:offset]),
                    "".join(chunks[chunk_index][offset + 1 :]),
                )
            )
        nodes, indices = [digest(*chunk) for chunk in chunks], [
            index // fan_out for index in indices
        ]
    return nodes[0], proofs


def build_manifest(leaves, fan_out=8):
    """Build (key, leaf, subroot, root, proof) manifest rows from (key, group, leaf) tuples."""
    group_names = {group for _, group, _ in leaves}
    group_names = sorted(
        group_names, key=lambda name: (name is not None, (name or "").encode())
    )
    sorted_leaves = sorted(
        leaves, key=lambda row: (row[0] is not None, row[0] or 0, row[2])
    )
    groups = [
        [(key, leaf) for key, group, leaf in sorted_leaves if group == name]
        for name in group_names
    ]
    subtrees = [
        build_tree([leaf for _, leaf in members], fan_out) for members in groups
    ]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        (key, leaf, subroot, root, tuple(proof + subroot_proof))
        for members, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for (key, leaf), proof in zip(members, proofs)
    ]


def compute_root_from_proof(node_hash, proof):
    for left, right in proof:
        node_hash = digest(left, node_hash, right)
    return node_hash
