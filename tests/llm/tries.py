"""In-memory reference implementation of the conversation prefix trie."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def build_reference_trie(
    conversations: dict[int, tuple[tuple[str, str], ...]],
) -> Counter:
    """Return a multiset of `COLUMNS` tuples, one per trie node, from each conversation's (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts = Counter()
    saved_tokens = Counter()
    for prefix, conv_ids in ids_by_prefix.items():
        n_words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_tokens[prefix[:depth]] += (len(conv_ids) - 1) * n_words
    rows = Counter()
    for prefix, conv_ids in ids_by_prefix.items():
        ends_digest = sha256(
            ",".join(
                str(conv_id) for conv_id in conv_ids if conversations[conv_id] == prefix
            ).encode()
        ).hexdigest()
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        rows[
            conv_ids[0],
            len(prefix),
            parent_id,
            len(conv_ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_tokens[prefix],
            ends_digest,
        ] += 1
    return rows
