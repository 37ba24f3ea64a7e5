"""A plain-Python model of batch-by-batch loading, used as a brute-force reference."""

import re
from collections import Counter

NAME_OK = re.compile(r"[A-Za-z \t\n\x0b\f\r]+")
BATCH_ID = re.compile(r"[0-9]{14}")


def errors(row):
    out = []
    if row["id"] is None:
        out.append("id_not_null")
    if row["name"] is None:
        out.append("name_not_null")
    if row["age"] is None:
        out.append("age_not_null")
    if row["name"] is not None and not NAME_OK.fullmatch(row["name"]):
        out.append("name_format")
    return out


def image(row):
    return (row["id"], row["name"], row["age"], row["batch_ts"])


def verdicts(landing, threshold=0.10):
    """batch_id -> (load_type, accepted) for every real batch."""
    by_batch = {}
    for r in landing:
        if r["batch_id"] and BATCH_ID.fullmatch(r["batch_id"]):
            by_batch.setdefault(r["batch_id"], []).append(r)
    out = {}
    for b, rows in by_batch.items():
        bad = sum(1 for r in rows if errors(r))
        valid_ids = Counter(r["id"] for r in rows if not errors(r))
        dup = any(c > 1 for c in valid_ids.values())
        out[b] = (rows[0]["load_type"], not (bad / len(rows) > threshold or dup), rows)
    return out


def replay(landing, start, order="batch", threshold=0.10):
    """Apply accepted batches one at a time; returns (final table, feed) as lists of tuples."""
    v = verdicts(landing, threshold)
    if order == "batch":
        seq = sorted(v)
    else:
        arrival = {b: min(r["landed_at"] for r in rows) for b, (_, _, rows) in v.items()}
        seq = sorted(v, key=lambda b: (arrival[b], b))
    table = [image(r) for r in start]
    feed = []
    version = 0
    for b in seq:
        load_type, ok, rows = v[b]
        if not ok:
            continue
        version += 1
        valid = [image(r) for r in rows if not errors(r)]
        if load_type == "full":
            feed += [(*t, "delete", version) for t in table]
            feed += [(*t, "insert", version) for t in valid]
            table = valid
        else:
            src = {t[0]: t for t in valid}
            kept = []
            matched = set()
            for t in table:
                if t[0] is not None and t[0] in src:
                    feed.append((*t, "update_preimage", version))
                    feed.append((*src[t[0]], "update_postimage", version))
                    matched.add(t[0])
                else:
                    kept.append(t)
            feed += [(*t, "insert", version) for t in valid if t[0] not in matched]
            table = kept + valid
    return table, feed
