"""A plain construction of Merkle proofs."""

from hashlib import sha256


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes):
    """Top of a tree, and the siblings of each leaf upwards as (is left, digest or nothing)."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, members in enumerate(groups):
            sibling = nodes[i ^ 1] if i ^ 1 < len(nodes) else ""
            for m in members:
                paths[m].append((i % 2 == 1, sibling))
        nodes = [h("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        groups = [sum(groups[i:i + 2], []) for i in range(0, len(groups), 2)]
    return nodes[0], paths


def proofs(docs, altered):
    """Leaf, top, root, digest of the siblings and root of the altered version of rows (doc_id, source, lang, n_chars, text).

    ``altered`` are the ids whose ``n_chars`` becomes one larger.
    """
    langs = sorted({d[2] for d in docs}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        rows = sorted((d for d in docs if d[2] == lang), key=lambda d: d[0])
        trees[lang] = (rows, *climb([leaf(*d) for d in rows]))
    root, upper = climb([trees[lang][1] for lang in langs])
    for lang, above in zip(langs, upper):
        rows, top, paths = trees[lang]
        for d, path in zip(rows, paths):
            n = d[3] + 1 if d[3] is not None and d[0] in altered else d[3]
            folded = leaf(*d[:3], n, d[4])
            for is_left, sibling in path + above:
                folded = h(sibling + folded if is_left else folded + sibling)
            yield (d[0], leaf(*d), top, root, h("".join(s for _, s in path + above)), folded, folded == root)
