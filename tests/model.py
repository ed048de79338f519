"""A small pure-Python model of the community rules, used to check the Spark jobs."""

from __future__ import annotations

import hashlib
import math
from decimal import Decimal

import pyarrow.parquet as pq

TWELVE = Decimal("1e-12")


def load_edges(data_dir: str) -> list[tuple[str, str, Decimal]]:
    """Valid edges of ``name_links`` with exact weights."""
    out = []
    for r in pq.read_table(f"{data_dir}/name_links.parquet").to_pylist():
        w = r["weight"]
        if r["src"] is None or r["dst"] is None or w is None or math.isnan(w) or math.isinf(w):
            continue
        out.append((r["src"], r["dst"], Decimal(repr(w)).quantize(TWELVE)))
    return out


def byte_order(names):
    return sorted(names, key=lambda s: s.encode("utf-8"))


def rank_labels(edges) -> dict[str, int]:
    nodes = byte_order({e[0] for e in edges} | {e[1] for e in edges})
    return {n: i for i, n in enumerate(nodes)}


def tie_key(seed: int, round_no: int, node: str, label: int) -> str:
    return hashlib.md5(f"{seed}|{round_no}|{node}|{label}".encode("utf-8")).hexdigest()


def propagate(edges, labels=None, tol=0.025, max_iter=50, tie_break="min", seed=0, start_round=1):
    """Synchronous rounds; returns (labels, history, states newest first)."""
    lab = dict(labels) if labels is not None else rank_labels(edges)
    out: dict[str, list[tuple[str, Decimal]]] = {}
    for s, d, w in edges:
        out.setdefault(s, []).append((d, w))
    history = []
    states = [dict(lab)]
    if not lab:
        return lab, history, states
    for r in range(start_round, start_round + max_iter):
        new = {}
        for n, old in lab.items():
            if n not in out:
                new[n] = old
                continue
            score: dict[int, Decimal] = {}
            for d, w in out[n]:
                score[lab[d]] = score.get(lab[d], Decimal(0)) + w
            best = max(score.values())
            tied = [l for l, v in score.items() if v == best]
            if tie_break == "min":
                new[n] = min(tied)
            else:
                new[n] = min(tied, key=lambda l: (tie_key(seed, r, n, l), l))
        changed = sum(1 for n in lab if new[n] != lab[n])
        lab = new
        states = [dict(lab)] + states[:2]
        ratio = changed / len(lab)
        history.append((r, len(lab), changed, ratio, ratio <= tol))
        if ratio <= tol:
            break
    return lab, history, states
