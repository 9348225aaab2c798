"""A plain prefix tree of conversations."""

from hashlib import sha256


def nodes(conversations):
    """Conversation id to its list of (role, text); what ``prefix_tree`` returns for them."""
    members, ends, children = {}, {}, {}
    for conv_id, turns in conversations.items():
        turns = tuple(turns)
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
            if depth:
                children.setdefault(turns[:depth - 1], set()).add(turns[:depth])
        ends.setdefault(turns, []).append(conv_id)
    leaves, saving = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, ())
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saving[node] = own + sum(saving[c] for c in below)
    for node, ids in members.items():
        yield (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children.get(node, ())),
               leaves[node], saving[node], sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest())
