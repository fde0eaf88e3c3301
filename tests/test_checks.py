"""Queries without reference SQL, checked against brute force or their stated bounds."""

import math

from oracle import duck_rows

from milestone_billing.jobs import estimates, history, links
from milestone_billing.jobs.reference_sql import CURRENT_CTES, with_ctes


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_linked_sale_line_groups_brute_force(spark, odd_dir):
    _, rows = duck_rows(odd_dir, with_ctes(CURRENT_CTES) + "SELECT sale_line_ids FROM lines")
    nodes, edges, lines = set(), [], {}
    for (ids,) in rows:
        ids = [x for x in ids if x is not None]
        for x in set(ids):
            lines[x] = lines.get(x, 0) + 1
        nodes.update(ids)
        edges += [(ids[0], x) for x in ids[1:]]
    expected = {n: (g, s, lines[n]) for n, (g, s) in _union_find(edges, nodes).items()}
    got = {r.sale_line_db_id: (r.group_id, r.group_size, r.lines)
           for r in links.linked_sale_line_groups(spark, odd_dir).collect()}
    assert got == expected


def test_linked_project_groups_brute_force(spark, odd_dir):
    _, ms = duck_rows(odd_dir, with_ctes(CURRENT_CTES) +
                      "SELECT project_db_id, sale_line_db_id FROM milestones "
                      "WHERE project_db_id IS NOT NULL")
    _, ls = duck_rows(odd_dir, with_ctes(CURRENT_CTES) + "SELECT sale_line_ids FROM lines")
    projects = {p for p, _ in ms}
    owners = {}
    for p, s in ms:
        if s is not None:
            owners.setdefault(s, set()).add(p)
    edges = []
    for ps in owners.values():
        ps = sorted(ps)
        edges += [(ps[0], x) for x in ps[1:]]
    for (ids,) in ls:
        ps = sorted({p for x in ids if x in owners for p in owners[x]})
        edges += [(ps[0], x) for x in ps[1:]]
    expected = _union_find(edges, projects)
    got = {r.project_db_id: (r.group_id, r.group_size)
           for r in links.linked_project_groups(spark, odd_dir).collect()}
    assert got == expected


def _rank_ok(sorted_vals, value, q, band):
    n = len(sorted_vals)
    target = q * n
    tol = max(1, band * n)
    ranks = [i + 1 for i, v in enumerate(sorted_vals) if v == value]
    return any(abs(r - target) <= tol + 1 for r in ranks)


def test_amount_quantiles_within_rank_band(spark, odd_dir):
    _, rows = duck_rows(odd_dir, with_ctes(CURRENT_CTES) +
                        "SELECT currency_name, -amount_currency FROM lines")
    per = {}
    for cur, amt in rows:
        per.setdefault(cur, []).append(float(amt))
    for r in estimates.approx_invoice_amount_quantiles(spark, odd_dir).collect():
        vals = sorted(per[r.currency_name])
        assert r.lines == len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(vals, float(v), q, 0.005)


def test_backlog_changes_against_two_snapshots(spark, odd_dir):
    old = {tuple(r[:6]): r.amount_to_invoice for r in
           history.backlog_as_known_at(spark, odd_dir, as_of="2025-01-01",
                                       known_at="2025-01-01 00:00:00").collect()}
    new = {tuple(r[:6]): r.amount_to_invoice for r in
           history.backlog_as_known_at(spark, odd_dir, as_of="2025-06-30",
                                       known_at="2025-07-01 00:00:00").collect()}
    expected = {}
    for k in old.keys() | new.keys():
        if k not in old:
            expected[k] = ("added", None, new[k])
        elif k not in new:
            expected[k] = ("cleared", old[k], None)
        elif old[k] != new[k]:
            expected[k] = ("changed", old[k], new[k])
    got = {tuple(r[:6]): (r.change, r.old_left, r.new_left)
           for r in history.backlog_changes(spark, odd_dir).collect()}
    assert got == expected
