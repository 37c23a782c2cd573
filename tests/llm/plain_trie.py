"""Reference implementation of the prefix report that compares full texts instead of hashes."""

import hashlib
from collections import defaultdict

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def group_conversations(rows) -> dict[int, tuple]:
    conversations = defaultdict(tuple)
    for conv_id, *_, role, text in sorted(
        (c, t is not None, t or 0, r or "", x or "") for c, t, r, x in rows
    ):
        conversations[conv_id] += ((role, text),)
    return dict(conversations)


def prefix_rows(conversations: dict[int, tuple]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
            children[turns[:depth]] |= {turns[: depth + 1]} - {turns[:depth]}
    leaf_counts, saved_words, rows = {}, {}, []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_prefixes = ids_by_prefix[prefix], children[prefix]
        word_count = len(prefix[-1][1].encode().split()) if prefix else 0
        leaf_counts[prefix] = sum(leaf_counts[child] for child in child_prefixes) or 1
        saved_words[prefix] = (
            sum(saved_words[child] for child in child_prefixes)
            + (len(ids) - 1) * word_count
        )
        terminal_ids_hash = hashlib.sha256(
            ",".join(str(n) for n in ids if conversations[n] == prefix).encode()
        ).hexdigest()
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        rows.append(
            (
                ids[0],
                len(prefix),
                parent_id,
                len(ids),
                len(child_prefixes),
                leaf_counts[prefix],
                saved_words[prefix],
                terminal_ids_hash,
            )
        )
    return sorted(rows)
