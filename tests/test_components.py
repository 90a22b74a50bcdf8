"""Candidate clusters against a union-find over the same lines."""

from __future__ import annotations

import duckdb

from hirelake import jobs


def test_clusters_match_union_find(spark, data_dir):
    source = f"{data_dir}/odd"
    got = {r.candidate_id: (r.cluster_id, r.cluster_size)
           for r in jobs.candidate_identity_clusters(spark, source).collect()}
    lines = duckdb.sql(f"SELECT candidate_id, email FROM read_parquet('{source}/candidate_profiles.parquet') "
                       "WHERE candidate_id IS NOT NULL").fetchall()
    parent: dict[str, str] = {}

    def find(x: str) -> str:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner: dict[str, str] = {}
    for cand, _ in lines:
        parent.setdefault(cand, cand)
    for cand, email in lines:
        if email is None:
            continue
        norm = email.strip().lower()
        if "@" not in norm:
            continue
        if norm in owner:
            a, b = find(cand), find(owner[norm])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            owner[norm] = cand
    groups: dict[str, list[str]] = {}
    for cand in parent:
        groups.setdefault(find(cand), []).append(cand)
    want = {}
    for members in groups.values():
        for m in members:
            want[m] = (min(members), len(members))
    assert got == want
